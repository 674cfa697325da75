"""Organisation trees of any depth, and units that the root doesn't reach."""

from shelfcheck import schemas
from shelfcheck.operators import hierarchy


def _units(spark, parents):
    return spark.createDataFrame([(k, p, f"Unit {k}", f"U{k}") for k, p in parents], schemas.ORG_UNIT)


def test_deep_tree_and_long_cycle(spark):
    chain = [(1, None), *((k, k - 1) for k in range(2, 14))]
    cycle = [(100 + k, 100 + (k + 1) % 10) for k in range(10)]
    org = _units(spark, [*chain, *cycle, (200, 105)])
    depths = {r["org_id"]: (r["depth"], r["system_id"]) for r in hierarchy.org_directory(org).collect()}
    assert all(depths[k] == (k - 1, 2 if k > 1 else None) for k in range(1, 14))
    assert all(depths[k] == (None, None) for k in (*range(100, 110), 200))
    reasons = {r["org_id"]: r["reason"] for r in hierarchy.unreachable_units(org).collect()}
    assert reasons == {**dict.fromkeys(range(100, 110), "cycle"), 200: "under_unreachable"}


def test_very_deep_tree_and_a_branch_below_a_cycle(spark):
    chain = [(1, None), *((k, k - 1) for k in range(2, 301))]
    cycle = [(1000 + k, 1000 + (k + 1) % 33) for k in range(33)]
    below = [(2000, 1005), *((k, k - 1) for k in range(2001, 2040))]
    orphans = [(3000, 9999), *((k, k - 1) for k in range(3001, 3012)), (4000, None)]
    org = _units(spark, [*chain, *cycle, *below, *orphans])
    depths = {r["org_id"]: (r["depth"], r["system_id"]) for r in hierarchy.org_directory(org).collect()}
    assert all(depths[k] == (k - 1, 2 if k > 1 else None) for k in range(1, 301))
    reasons = {r["org_id"]: r["reason"] for r in hierarchy.unreachable_units(org).collect()}
    assert reasons == {
        **{k: "cycle" for k, _ in cycle},
        **{k: "under_unreachable" for k, _ in [*below, *orphans]},
        3000: "missing_parent",
        4000: "other_root",
    }
