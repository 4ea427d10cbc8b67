"""Results do not depend on how the input is partitioned: the same rows
split into 1, 5 or 17 partitions give the same answer."""

import os

import pytest

from bizlens.plans import fraud, ledger, monitoring
from bizlens.sources import read_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("parts", [1, 5, 17])
def test_retry_classes(spark, small, parts):
    p = fraud.payments_once(spark, small, ["sender_id", "timestamp", "transaction_status", "is_fraud"])
    base = rows(fraud.summarize_retry(fraud.retry_classified(p)))
    assert rows(fraud.summarize_retry(fraud.retry_classified(p.repartition(parts)))) == base


@pytest.mark.parametrize("parts", [1, 5, 17])
def test_structuring(spark, small, parts):
    t = read_table(spark, small, "aml_transactions")
    assert rows(monitoring.detect_structuring(t.repartition(parts))) == rows(monitoring.detect_structuring(t))


@pytest.mark.parametrize("parts", [1, 5, 17])
def test_balances(spark, small, parts):
    t = ledger.ledger(spark, small)
    assert rows(ledger.closing_balances(t.repartition(parts))) == rows(ledger.closing_balances(t))
