"""Tests for the stored output and input validation of the warehouse jobs."""

import json
import re
from pathlib import Path

import pandas as pd
import pytest

from roadtoll.errors import MissingColumnError, MissingInputError
from roadtoll.plans import load, publish
from roadtoll.plans.audit import audit_warehouse
from roadtoll.quality.queries import referential_integrity
from roadtoll.quality.star_checks import AUDITED_TABLES
from roadtoll.sources.raw import (
    raw_tables_from_folder,
    raw_tables_from_frames,
    read_raw,
)
from roadtoll.warehouse import dimensions
from roadtoll.warehouse.store import FILE_FORMATS, Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.helpers import get_physical_plan, create_raw_df, rows, write_data_dir


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


@pytest.fixture(scope="module")
def warehouses(spark, awkward_dir, tmp_path_factory):
    by_format = {
        file_format: Warehouse(spark, tmp_path_factory.mktemp(file_format), file_format)
        for file_format in FILE_FORMATS
    }
    for warehouse in by_format.values():
        load.load_warehouse(raw_tables_from_folder(spark, awkward_dir), warehouse)
    return by_format


def test_year_filter_prunes_partitions(warehouses):
    one_year_df = warehouses["parquet"].table("fact_monthly").where("year = 2015")
    assert re.search(
        r"PartitionFilters: \[[^\]]*= 2015", get_physical_plan(one_year_df)
    )


def test_load_overwrites_previous_load_and_reports_retained_row_count(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for years in (["2001", "2002", "2003"], ["2023", "2023", "2024"]):
        crashes_df = create_raw_df(
            spark, "crashes", [{"crash_id": int(year), "year": year} for year in years]
        )
        raw_tables = raw_tables_from_frames(crashes=crashes_df.drop("bus_involvement"))
        result = load.load_warehouse(raw_tables, warehouse, ["dim_vehicle"])
    assert result.crash_rows == 2
    assert rows(warehouse.table("dim_vehicle")) == [(2023, None, None, None)]


def test_full_load_reads_raw_crashes_once_and_removes_scratch_dir(
    spark, tmp_path, monkeypatch
):
    data_dir = write_data_dir(tmp_path / "data", **generate_edge_case_tables())
    store_tables = load.store_tables

    def truncate_raw_crashes_and_store(*args):
        Path(data_dir, "crashes.parquet").write_bytes(b"")
        store_tables(*args)

    monkeypatch.setattr(load, "store_tables", truncate_raw_crashes_and_store)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.glob("roadtoll-*"))
    assert load.load_warehouse(
        raw_tables_from_folder(spark, data_dir),
        Warehouse(spark, tmp_path / "warehouse"),
    ).crash_rows
    assert set(checkpoint_dir.glob("roadtoll-*")) == dirs_before


def test_load_validates_inputs_before_writing(spark, awkward_dir, tmp_path):
    table_names = (
        "crashes",
        "fatalities",
        "lga_report_lines",
        "remoteness_report_lines",
    )
    inputs = {name: read_raw(spark, awkward_dir, name) for name in table_names}
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(MissingColumnError, match="age_group"):
        inputs_missing_column = inputs | {
            "fatalities": inputs["fatalities"].drop("age_group")
        }
        load.load_warehouse(raw_tables_from_frames(**inputs_missing_column), warehouse)
    with pytest.raises(MissingInputError, match="remoteness_report_lines"):
        load.load_warehouse(
            raw_tables_from_frames(**{name: inputs[name] for name in table_names[:-1]}),
            warehouse,
        )
    assert not get_file_mtimes(tmp_path)


def test_load_from_files_requires_every_file_kind(spark, tmp_path):
    for kind in load.FILE_KINDS:
        (tmp_path / "inbox" / kind).mkdir(parents=True)
        if kind != "counts":
            (tmp_path / "inbox" / kind / "delivery.csv").write_text("A title\n")
    with pytest.raises(MissingInputError, match="counts"):
        load.load_from_files(
            str(tmp_path / "inbox"), Warehouse(spark, tmp_path / "warehouse", "csv")
        )
    assert not (tmp_path / "warehouse").exists()


def test_integrity_checks_detect_crashes_missing_from_dimension(
    spark, tmp_path, monkeypatch
):
    records = [{"crash_id": crash_id, "year": "2015"} for crash_id in (1, 2, 3)]
    data_dir = write_data_dir(tmp_path / "data", crashes=records, fatalities=records)
    for name, dropped_id in (("vehicle", 1), ("driver", 3)):
        build = getattr(dimensions, name)
        monkeypatch.setattr(
            dimensions,
            name,
            lambda df, build=build, dropped_id=dropped_id: build(df).where(
                f"crash_id != {dropped_id}"
            ),
        )

    def collect_orphan_keys(report_df):
        return dict(
            rows(
                report_df.where("orphan_keys > 0").select("parent_table", "sample_keys")
            )
        )

    assert collect_orphan_keys(referential_integrity(spark, data_dir)) == {
        "dim_vehicle": (1,),
        "dim_driver": (3,),
    }
    audit = audit_warehouse(
        load.build_scratch_warehouse(spark, data_dir, AUDITED_TABLES),
        str(tmp_path / "audit"),
    )
    assert collect_orphan_keys(audit["integrity"]) == {"dim_vehicle": (1,)}


def test_integrity_check_cleans_raw_crashes_only_once(spark, awkward_dir, monkeypatch):
    original_write, input_files = Warehouse.write, []

    def write_spy(warehouse, name, df, *args):
        input_files.extend(Path(file).name for file in df.inputFiles())
        original_write(warehouse, name, df, *args)

    monkeypatch.setattr(Warehouse, "write", write_spy)
    referential_integrity(spark, awkward_dir)
    assert input_files.count("crashes.parquet") == 1


def test_audit_requires_every_table(spark, tmp_path):
    with pytest.raises(MissingInputError):
        audit_warehouse(Warehouse(spark, tmp_path), str(tmp_path))
    assert not get_file_mtimes(tmp_path)


def test_mining_exports_baskets_as_csv_with_json_items(warehouses, tmp_path):
    result = publish.mine_warehouse(warehouses["parquet"], str(tmp_path))
    exported_pdf = pd.concat(
        map(pd.read_csv, (tmp_path / "transactions").glob("*.csv"))
    )
    assert list(exported_pdf.columns) == ["crash_id", "transaction"]
    assert len(exported_pdf) == result.baskets
    attribute_names = [
        item.partition("=")[0] for item in json.loads(exported_pdf.transaction.iloc[0])
    ]
    assert attribute_names == ["vehicle", "driver_age", "gender", "state"]


def test_readme_example_runs(spark, warehouses, awkward_dir, monkeypatch, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    example = re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1]
    monkeypatch.setattr("roadtoll.session.build_session", lambda: spark)
    exec(
        example.replace("/data/warehouse", warehouses["parquet"].root).replace(
            "/data/raw", awkward_dir
        ),
        {},
    )
    assert "Non-Holiday" in capsys.readouterr().out
