"""Check that synthetic faulty bulk updates injected into the account feed rank among the top anomalies."""

import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from daybook.analysis import unusual
from daybook.jobs import statistics
from daybook.jobs.bank import ACCOUNTS, BankTables
from daybook.jobs.terms_sql import latest_live_records, build_query
from daybook.operators.envelope import with_audit
from daybook.runtime.workspace import stored
from daybook.sources.schemas import ENVELOPE
from tests.support import feed, run_sql, collect_sorted_tuples

BALANCE = re.compile(r"(?<=<c5>)\d{3,}\.\d\d(?=<)")
FAULTS = {
    "cents-as-units": lambda xml: BALANCE.sub(
        lambda amount: str(Decimal(amount[0]) * 100), xml
    ),
    "decimal-comma": lambda xml: BALANCE.sub(
        lambda amount: amount[0].replace(".", ","), xml
    ),
    "currency-wiped": lambda xml: re.sub("<c4>[^<]*</c4>", "", xml),
}


@pytest.mark.parametrize("fault", FAULTS)
def test_injected_anomalies_rank_in_top_two_percent(spark, sample, tmp_path, fault):
    columns = ", ".join([*ENVELOPE, "xmlrecord"])
    sql = f"SELECT {columns} FROM {latest_live_records('accounts')} WHERE sv['CURRENCY'] IS NOT NULL ORDER BY pos"
    source_rows = [
        row
        for row in run_sql(sample, build_query(sql)).to_pylist()
        if BALANCE.search(row["xmlrecord"])
    ][:25]
    commit_metadata = {"scn": str(10**15), "op_ts": "2024-03-25 10:01:00.000000"}
    anomalies = [
        row
        | commit_metadata
        | {"pos": f"bad{i}", "xmlrecord": FAULTS[fault](row["xmlrecord"])}
        for i, row in enumerate(source_rows)
    ]

    bank = BankTables(spark, sample)
    changes = with_audit(bank.feed(ACCOUNTS).union(feed(spark, *anomalies)))
    features = unusual.extract_change_features(
        changes,
        bank.record(ACCOUNTS),
        "WORKING_BALANCE",
        statistics.ROUTINE_ACCOUNT_FIELDS,
    )
    features = stored(features, str(tmp_path / "traits"))
    scores = unusual.score_changes(
        features, unusual.fit_frequency_model(features)
    ).toPandas()
    assert scores.nlargest(len(scores) // 50, "score").pos.str.startswith(
        "bad"
    ).sum() == len(anomalies)


def test_every_distinct_change_gets_one_finite_score(spark, hostile):
    scores = collect_sorted_tuples(
        statistics.unusual_change_scores(spark, hostile), "pos", "score"
    )
    assert [pos for pos, _ in scores] == sorted(
        set(pq.read_table(f"{hostile}/{ACCOUNTS}.parquet")["pos"].to_pylist())
    )
    assert all(0 <= score < float("inf") for _, score in scores)
