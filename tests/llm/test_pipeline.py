"""The corpus pipeline on small tables that the test writes."""

import os
import random

import corpus_pipeline


def sentence(rng, n=12):
    return " ".join("".join(rng.choices("abcdefghijklm", k=rng.randint(2, 8))) for _ in range(n)) + ". "


def test_each_stage_takes_out_what_it_should(spark, scratch):
    rng = random.Random(6)
    clean = ["".join(sentence(rng) for _ in range(8)) for _ in range(60)]
    insults = ["zzgrobian", "zzschuft", "zzlump"]  # made-up insults, so that the test text stays harmless
    toxic = [f"{sentence(rng)}you {rng.choice(insults)} {sentence(rng)}" for _ in range(40)]
    item = sentence(rng, 30)
    near = clean[0].replace(clean[0].split()[40], "changed")
    rows = list(enumerate([*clean, near, clean[1], f"{sentence(rng)}{item}{sentence(rng)}", *toxic, None, ""]))
    docs = [(i, t, None if i % 7 else "en", f"s{i}", len(t or ""), i) for i, t in rows]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long, value long"),
        "labels": ([(i, 1, int(63 <= i < 103)) for i, _ in rows if i % 3], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    frame, seen = spark.read.parquet(os.path.join(scratch, "documents.parquet")), []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = os.path.join(scratch, f"out{number}")
        stage(spark, frame, scratch).write.parquet(out)
        frame = spark.read.parquet(out)
        assert frame.columns == tables["documents"][1].replace(" long", "").replace(" string", "").split(", ")
        seen.append({r.doc_id: r.text for r in frame.collect()})
    assert set(seen[0]) == set(range(63)) | {103, 104}
    assert set(seen[1]) == set(seen[0]) - {61} and seen[1][5] == clean[5]  # 61 is a copy, so nothing of it is left
    assert len(seen[1][60]) < len(near) / 2
    assert set(seen[2]) >= set(range(60))
    assert set(seen[3]) == set(seen[2]) - {62}
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == set(seen[3])


def test_near_duplicates_go_by_row_and_not_by_id(spark):
    rng = random.Random(7)
    first, other = sentence(rng, 40), sentence(rng, 40)
    rows = [(1, first), (2, first + "more"), (2, other), (None, first + "again"), (None, None), (3, ""), (3, "")]
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, row string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(str, got)) == sorted(f"Row(doc_id={i!r}, text={t!r}, row='k')" for i, t in [rows[3], *rows[2:3], *rows[4:]])


def test_stages_take_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for name, schema in [("documents", docs.schema), ("labels", "doc_id long, quality int, toxic int"),
                         ("benchmark", "item_id long, text string")]:
        spark.createDataFrame([], schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, scratch).collect() == []
