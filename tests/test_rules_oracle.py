"""The rule queries agree with plain SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from paywatch.operators import rules as R
from paywatch.plans import catalog as C

from .conftest import duck, duck_rows, rows_of, sf_dir

CASES = [
    (C.structuring_hits, R.STRUCTURING_HITS_SQL),
    (C.velocity_hits, R.VELOCITY_HITS_SQL),
    (C.round_amount_hits, R.ROUND_AMOUNT_HITS_SQL),
    (C.beneficiary_rotation_hits, R.BENEFICIARY_ROTATION_HITS_SQL),
    (C.structuring_alerts, R.STRUCTURING_ALERTS_SQL),
    (C.velocity_alerts, R.VELOCITY_ALERTS_SQL),
    (C.round_amount_alerts, R.ROUND_AMOUNT_ALERTS_SQL),
    (C.beneficiary_rotation_alerts, R.BENEFICIARY_ROTATION_ALERTS_SQL),
    (C.rule_alerts_uncapped, R.RULE_ALERTS_UNCAPPED_SQL),
    (C.rule_hit_counts, R.RULE_HIT_COUNTS_SQL),
    (C.transaction_multi_rule_hits, R.TRANSACTION_RULE_HITS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_rule_query_matches_sql(spark, data_dir, folder, query, sql):
    root = sf_dir(data_dir, folder)
    got = query(spark, root)
    want = duck_rows(duck(root), sql)
    assert rows_of(got) == want
