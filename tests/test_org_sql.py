import pytest

from bizmarts.operators.hierarchy import ancestor_closure
from bizmarts.plans import org as G
from compare import assert_same_rows
from table_data import sf_dir

CASES = [
    ("org_hierarchy_closure", G.org_hierarchy_closure_job, G.ORG_HIERARCHY_CLOSURE_SQL),
    ("org_subtree_headcount", G.org_subtree_headcount_job, G.ORG_SUBTREE_HEADCOUNT_SQL),
    ("org_subtree_payroll", G.org_subtree_payroll_job, G.ORG_SUBTREE_PAYROLL_SQL),
    ("management_chain_depth", G.management_chain_depth_job, G.MANAGEMENT_CHAIN_DEPTH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_org_report_matches_sql(spark, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir()), duck, sql)


def test_closure_stops_on_cycles(spark):
    # 1 -> 2 -> 3 -> 2 (a cycle that 1 walks into), and 4 -> 4 is dropped as a self edge upstream.
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 2)], "child bigint, parent bigint")
    got = sorted(tuple(r) for r in ancestor_closure(edges).collect())
    assert got == [(1, 2, 1), (1, 3, 2), (2, 3, 1), (3, 2, 1)]
