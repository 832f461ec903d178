"""User profiles against reference SQL, and favourite keywords against a plain count."""

import unicodedata
from collections import Counter, defaultdict

from shopflow.operators.actions import readable_actions
from shopflow.plans import journeys
from shopflow.sources.tables import read_table
from tests.compare import assert_same


def test_user_profile(spark, sf001):
    profiles = journeys.user_profile(spark, sf001)
    assert_same(profiles.drop("favourite_keyword"), sf001, journeys.USER_PROFILE_SQL)

    searches = readable_actions(read_table(spark, sf001, "user_visit_action"), ["user_id", "search_keyword"])
    counts = defaultdict(Counter)
    for user, keyword in searches.where("search_keyword is not null").select("user_id", "search_keyword").collect():
        folded = " ".join(unicodedata.normalize("NFKC", keyword).split()).lower()
        if folded:
            counts[user][folded] += 1
    got = {user: keyword for user, keyword in profiles.select("user_id", "favourite_keyword").collect()}
    assert any(got.values())
    for user, keyword in got.items():
        best = min(counts[user], key=lambda k: (-counts[user][k], k)) if counts[user] else None
        assert keyword == best
