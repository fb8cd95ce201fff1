"""End-to-end tests of the scheduled jobs from landing to gold, mostly via the CLI, using synthetic files."""

import json
import subprocess
import sys
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from queue import Queue
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import document, gold_row, variable, write_export, write_files
from tests.support import assert_rows, collect_rows
from vitalake import cli
from vitalake.plans import jobs
from vitalake.plans.lake import Lake
from vitalake.quality import queries as quality
from vitalake.sources.landing import deliver_unpacked
from vitalake.streaming.runner import Pace, stop_stream
from vitalake.tables import catalog

HEALTH_FILE = """\
GHO (CODE),GHO (DISPLAY),PUBLISHSTATE (CODE),YEAR (CODE),COUNTRY (CODE),SEX (CODE),Display Value,Numeric
#indicator+code,#indicator+name,#status+code,,#country+code,#sex+code,,#indicator+value+num
WHOSIS_000001,"Life expectancy, years",PUBLISHED,2010,AA,BTSX,"70,0",70
WHOSIS_000001,"Life expectancy, years",PUBLISHED,2010,AA,,,72
WHOSIS_000001,"Life expectancy, years",PUBLISHED,2010,BB,,,60
"""
ECONOMY_FILE = "Country Name,Country ISO3,Year,Indicator Name,Indicator Code,Value\nAland,AA,2010,GDP,NY.GDP.PCAP.CD,{}"
OVERDOSE_FILE = json.dumps(
    document(
        {1: ("Aland", "AA"), 2: (None, "BB")},
        variable("Opioid", None, (1, 2010, 5), (2, 2010, 0)),
    )
)


@pytest.fixture
def database():
    return f"test_{uuid4().hex}"


@pytest.fixture
def base(tmp_path):
    write_files(tmp_path / "landing" / "who", {"a.csv": HEALTH_FILE})
    write_files(
        tmp_path / "landing" / "wb",
        {"a.csv": ECONOMY_FILE.format(100), "empty.csv": ""},
    )
    write_files(
        tmp_path / "landing" / "overdose",
        {"a.json": OVERDOSE_FILE, "error.json": "<html>"},
    )
    return tmp_path


@pytest.fixture
def run(spark, base, database):
    def run_command(name: str, *options: str) -> None:
        cli.main(
            [
                name,
                "--base-path",
                str(base),
                *([] if name == "bronze" else ["--database", database]),
                *options,
            ]
        )

    return run_command


def test_pipeline_builds_gold_then_loads_incrementally(spark, base, database, run):
    def assert_gold(gdp: float) -> None:
        expected_row = gold_row(
            "Aland", 2010, life_expectancy=71, gdp_capita=gdp, opioids_deaths=5
        )
        assert_rows(
            spark.table(f"{database}.gold_all_indicators").dropna(), [expected_row]
        )

    run("run-all")
    run("run-all")
    assert_gold(100)
    assert_rows(
        catalog.table_sizes(spark, database).drop("column_count"),
        [
            ("silver_health_indicators", 4),
            ("silver_health_indicators_descriptions", 2),
            ("overdoses_silver", 2),
            ("gold_health_indicators", 2),
            ("gold_all_indicators", 2),
        ],
    )

    write_files(base / "landing" / "wb", {"revised.csv": ECONOMY_FILE.format(200)})
    run("bronze", "--feed", "wb", "--max-files", "1")
    run("refresh", "--feeds", "wb")
    assert_gold(200)


def test_load_with_only_tag_rows_leaves_gold_unchanged(spark, base, database, run):
    run("run-all")
    rows_before = collect_rows(spark.table(f"{database}.gold_all_indicators"))
    write_files(
        base / "landing" / "who", {"tags.csv": "\n".join(HEALTH_FILE.splitlines()[:2])}
    )
    write_files(base / "landing" / "overdose", {"another-error.json": "<html>"})
    run("run-all")
    assert [country for country, *_ in rows_before].count(None) == 1
    assert collect_rows(spark.table(f"{database}.gold_all_indicators")) == rows_before


def test_ingest_csv_loads_directory_with_inferred_schema(spark, tmp_path, capsys):
    path_args = [
        f"--{name}-path={tmp_path / name}"
        for name in ("landing", "table", "checkpoint")
    ]
    initial = {
        "a.csv": "\N{BYTE ORDER MARK}Ward (Name),Beds\r\nEast, 12\r\n",
        "b.csv": "\nShare,Beds\n0.5,\nNaN,3",
    }
    for files in (initial, {}, {"c.csv": "Beds,Unknown\n7,x"}):
        write_files(tmp_path / "landing", files)
        cli.main(["ingest-csv", *path_args])
    assert capsys.readouterr().out.endswith("\n4 rows\n")
    df = spark.read.parquet(str(tmp_path / "table"))
    assert df.dtypes == [
        ("Beds", "int"),
        ("Share", "double"),
        ("Ward_Name", "string"),
        ("ingestion_date", "date"),
    ]
    assert_rows(
        df.selectExpr("Beds", "string(Share)", "Ward_Name"),
        [(12, None, "East"), (None, "0.5", None), (3, "NaN", None), (7, None, None)],
    )


def test_deliver_unpacked_prevents_path_traversal_and_hidden_files(
    spark, frame, tmp_path
):
    file_names = [
        "plain name.csv",
        "../outside.csv",
        "_hidden.csv",
        "c:d.csv",
        "looks packed.gz",
    ]
    files_df = frame(
        [(name, "é") for name in file_names], "file_name string, content string"
    )
    landing = deliver_unpacked(files_df, f"{tmp_path}/in")
    assert_rows(landing.read(spark).select("content"), [("é",)] * len(file_names))
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_stage_commands_print_row_counts(spark, database, run, capsys):
    run("bronze", "--feed", "who")
    assert "4 rows" in capsys.readouterr().out
    run("silver", "--feed", "who")
    assert "3 rows" in capsys.readouterr().out
    run("gold")
    assert "0 rows" in capsys.readouterr().out
    assert spark.table(f"{database}.gold_health_indicators").count() == 2


def test_optional_streams_and_export_read_from_lake(spark, base, database, capsys):
    jobs.run_bronze(spark, str(base), "wb")
    jobs.run_silver(spark, str(base), database, "wb")
    write_files(
        base / "landing" / "wb",
        {"copy.csv": ECONOMY_FILE.format(100), "new.csv": ECONOMY_FILE.format(200)},
    )
    jobs.run_bronze(spark, str(base), "wb")
    for stream, n_rows in [
        ("revision-alerts", 1),
        ("distinct-records", 2),
        ("latest-figures", 1),
        ("load-counts", 1),
    ]:
        cli.main(["follow", stream, "--base-path", str(base)])
        assert capsys.readouterr().out.endswith(f"\n{n_rows} rows\n")

    export_dir = str(base / "export")
    cli.main(["export", "--base-path", str(base), "--data-dir", export_dir])
    assert_rows(
        quality.redelivered_files(spark, export_dir).drop("delay_seconds"),
        [("wb", "copy.csv", "a.csv")],
    )
    assert_rows(
        quality.merge_change_log(spark, export_dir),
        [("NY.GDP.PCAP.CD", "AA", 2010, "update", 100, 200, 1)],
    )


def test_recurring_silver_job_can_start_before_first_load(spark, base, database):
    completed_batches = Queue()
    pace = replace(Pace().repeating("1 second"), after_batch=completed_batches.put)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(jobs.run_silver, spark, str(base), database, "wb", pace)
        try:
            while not (spark.streams.active or future.done()):
                time.sleep(0.1)
            jobs.run_bronze(spark, str(base), "wb")
            completed_batches.get(timeout=120)
            assert_rows(
                spark.table(f"{database}.silver_health_indicators"),
                [("NY.GDP.PCAP.CD", "AA", 2010, 100)],
            )
        finally:
            stop_stream(spark, Lake.open(spark, str(base)).checkpoint("wb_silver"))
        future.result()


def test_gold_is_not_built_when_a_silver_stage_fails(spark, base, database):
    write_files(base / "damaged", {"part.parquet": "no Parquet at all"})
    with pytest.raises(StreamingQueryException):
        jobs.refresh(
            spark, str(base), database, bronze_paths={"overdose": str(base / "damaged")}
        )
    assert not Lake.open(spark, str(base)).gold_all.exists()


def test_clean_up_rebuilds_from_landing_files(spark, base, database, run):
    run("run-all", "--feeds", "who", "wb")
    run("run-all", "--feeds", "wb", "--clean-up")
    assert_rows(
        spark.table(f"{database}.silver_health_indicators"),
        [("NY.GDP.PCAP.CD", "AA", 2010, 100)],
    )
    assert [path.name for path in base.glob("edition-*")] == ["edition-0002"]
    assert (base / "landing" / "who" / "a.csv").exists()


def test_clean_up_preserves_directories_from_earlier_runs(
    spark, base, database, caplog
):
    write_files(base / "edition-0007", {"theirs.txt": "kept"})
    assert Lake.open(spark, str(base), database).clean_up().edition == 8
    assert (base / "edition-0007" / "theirs.txt").exists()
    assert "edition-0007 is no longer used" in caplog.text


def test_clean_up_reports_but_does_not_modify_lake_from_another_process(
    spark, base, database, run, capsys
):
    command = [
        "run-all",
        "--master=local[2]",
        f"--base-path={base}",
        f"--database={database}",
        "--feeds",
        "wb",
    ]
    root = Path(cli.__file__).parents[1]
    subprocess.run(
        [sys.executable, "-m", "vitalake", *command], cwd=root, check=True, timeout=600
    )
    write_files(base / "edition-0001-copy", {"theirs.txt": "kept"})
    files_before = {
        path: path.read_bytes() for path in base.rglob("*") if path.is_file()
    }

    run("run-all", "--feeds", "who", "--clean-up")
    assert spark.table(f"{database}.silver_health_indicators").count() == 3
    assert {path: path.read_bytes() for path in files_before} == files_before
    ((unused_dir, size_bytes),) = Lake.open(spark, str(base)).unused_folders().items()
    assert unused_dir.endswith("/edition-0001") and size_bytes > 1000
    assert (
        f"no longer used, {size_bytes} bytes: {unused_dir}" in capsys.readouterr().err
    )


def test_queries_are_listed_and_run_by_name(spark, tmp_path, capsys):
    cli.main(["list"])
    assert "gold_doctors_report" in capsys.readouterr().out
    gold_rows = [
        gold_row("B", 2001, medical_doctors=2),
        gold_row(None, 2000),
        gold_row("A", 2017),
    ]
    export_dir = write_export(tmp_path / "export", stored_gold=gold_rows)
    output_dir = str(tmp_path / "report")
    cli.main(
        [
            "query",
            "gold_doctors_report",
            "--data-dir",
            export_dir,
            "--output",
            output_dir,
        ]
    )
    assert_rows(spark.read.parquet(output_dir), [(None, 0), ("B", 2)])
