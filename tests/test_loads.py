"""Test that loads are atomic, idempotent and avoid unnecessary work."""

from datetime import date
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_dataset
from tests.support import make_table_df, line, rows, write_file
from tillhouse.modelling import star
from tillhouse.modelling.sale_lines import build_sale_lines
from tillhouse.plans.reporting import daily_run
from tillhouse.plans.revisions import replay_quarantine, roll_back_deliveries
from tillhouse.profiling.cleaning import save_cleaned
from tillhouse.quality.audits import count_orphans
from tillhouse.schemas import SALES
from tillhouse.settings import PERIOD_RULES, BusinessRules
from tillhouse.sources.feeds import FeedFormat
from tillhouse.sources.warehouse import Warehouse

JANUARY = date(2023, 1, 15)
MARCH = date(2023, 3, 15)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=2)


@pytest.mark.parametrize("job", [daily_run])
@pytest.mark.parametrize("source", ["absent.csv", "landing"])
def test_jobs_fail_before_writing_when_input_is_missing(spark, tmp_path, job, source):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "upload.csv.tmp").write_text("InvoiceNo\n")
    with pytest.raises(FileNotFoundError, match="landed"):
        job(
            spark,
            str(tmp_path / source),
            str(tmp_path / "warehouse"),
            PERIOD_RULES,
            FeedFormat.CSV,
        )
    assert not (tmp_path / "warehouse").exists()


def test_reports_run_only_after_successful_load(spark, tmp_path):
    warehouse = Warehouse.empty(spark, str(tmp_path / "warehouse"))
    warehouse.publish()
    Path(warehouse.quarantine_folder).write_text(
        "a file where the quarantine folder should be"
    )
    with pytest.raises(Exception, match="quarantine"):
        daily_run(
            spark,
            write_file(tmp_path / "lines", "invoice_lines", [line(1)]),
            warehouse.root,
            PERIOD_RULES,
        )
    assert Warehouse.open(spark, warehouse.root).table(SALES).isEmpty()
    assert not Path(warehouse.reports_folder).exists()


def test_carriers_and_providers_support_case_insensitive_matching(spark):
    rules = BusinessRules(match_case=False)
    sales_df = build_sale_lines(
        make_table_df(
            spark, "invoice_lines", [line(1, country="Usa", payment_mode="UPI")]
        ),
        rules,
    )
    assert rows(star.shipping(sales_df, rules), "shipping_carrier") == [("FedEx",)]
    assert rows(star.payments(sales_df, rules), "card_provider") == [("PhonePe",)]
