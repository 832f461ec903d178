"""The memory that steps over a batch of texts need."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shopflow.llm import near_duplicates, toxicity
from shopflow.llm.text import text_slices

PLACE = np.full(toxicity.BUCKETS, -1, np.int64)
PLACE[::64] = np.arange(len(PLACE[::64]))
MACHINE = toxicity.Machine(PLACE, 0.0, np.ones(PLACE.max() + 1, np.float32),
                           np.ones((PLACE.max() + 1, toxicity.FACTORS), np.float32))


@pytest.mark.parametrize("step", [lambda texts: toxicity._scores(texts, MACHINE), near_duplicates.shingle_sets])
def test_memory_is_a_few_times_that_of_a_batch(step):
    rng = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(5000)])
    texts = pa.array([" ".join(words[rng.integers(0, len(words), 700)]) for _ in range(4000)])
    assert texts.nbytes > 15 << 20
    tracemalloc.start()
    for part in text_slices(texts):
        step(part)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * texts.nbytes
