"""Tests for ingesting, cleaning, merging and validating landing files."""

import os
from collections import defaultdict
from datetime import datetime

import pytest

from martwright import jobs
from martwright.feeds.ingest import (
    FILE_LOG_TABLE,
    UnreadableFileError,
    ingest_strictly,
    ingest_tolerantly,
)
from martwright.feeds.layer import CLEANED_LAYER, RAW_LAYER, FeedLayer
from martwright.sources import formats
from martwright.sources.landing import landing_files
from martwright.sources.readers import read_cells
from tests import feed_model as model
from tests.files import encode
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    make_landing_row,
    collect_sorted_rows,
    run_jobs,
    settings,
    write_source,
)

READERS = {
    "read_csv_files": ".csv",
    "read_json_files": ".json",
    "read_excel_files": ".xlsx",
    "read_html_tables": ".html",
    "read_parquet_files": ".parquet",
    "read_pickle_files": (".pickle", ".pkl"),
}
FILE_JOBS = [
    "side_feed_job",
    "stream_landing_ingest",
    "consolidate_fragments",
    "ingest_folders_tolerant",
    "ingest_folders_strict",
    "clean_operations_feeds",
    "clean_default_feeds",
    "feed_schema_drift",
    *READERS,
]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def files(source) -> list[model.File]:
    return model.load(source)


@pytest.fixture(scope="module")
def result_of(spark, source, awkward):
    with settings(spark, LARGE_DATA_SETTINGS if source == awkward else {}):
        results = run_jobs(spark, FILE_JOBS, source)
    return lambda name: results[name].result()


@pytest.mark.parametrize("name", READERS)
def test_readers_return_all_cells(result_of, files, name):
    readable = [
        file
        for file in files
        if file.frame is not None and file.path.endswith(READERS[name])
    ]
    assert readable
    assert_rows_equal(
        result_of(name),
        [
            cell
            for file in readable
            for cell in model.expected_cells(file.path, file.frame)
        ],
    )


def test_tolerant_ingest_reports_status_per_file(result_of, files):
    def expected_shape(file):
        return (
            (len(file.frame), file.frame.shape[1] + 1)
            if file.status == "loaded"
            else (None, None)
        )

    assert_rows_equal(
        result_of("ingest_folders_tolerant"),
        [(f.path, *f.table, f.status, *expected_shape(f)) for f in files],
    )


def test_strict_ingest_reports_status_per_folder(result_of, source):
    files_by_schema = defaultdict(list)
    for file in model.load(
        source, ("csv", "json", "xlsx", "html", "parquet", "pickle")
    ):
        if "/" in file.path:
            files_by_schema[file.table[0]].append(file)
    expected = []
    for schema, files in files_by_schema.items():
        first_unreadable = min(
            (file.path for file in files if file.status == "unreadable"), default=None
        )
        row_counts = [len(file.frame) for file in files if file.status == "loaded"]
        totals = (
            (None, None) if first_unreadable else (len(row_counts), sum(row_counts))
        )
        skipped_count = sum(file.status == "skipped" for file in files)
        expected.append(
            (
                schema,
                "failed" if first_unreadable else "loaded",
                first_unreadable,
                skipped_count,
                *totals,
            )
        )
    assert_rows_equal(result_of("ingest_folders_strict"), expected)


def test_streaming_ingest_loads_same_tables_as_batch(result_of, files):
    loaded = (file for file in files if file.status == "loaded")
    expected = [
        (*file.table, file.name, file.modified_at, len(file.frame)) for file in loaded
    ]
    assert_rows_equal(result_of("stream_landing_ingest"), expected)


def test_operations_cleaning_rules(result_of, files):
    fragments = [
        (file.path, frame)
        for file, frame in model.cleaned(files)
        if file.folder == "operation"
    ]
    assert_rows_equal(
        result_of("clean_operations_feeds"),
        [cell for fragment in fragments for cell in model.expected_cells(*fragment)],
    )


def test_default_cleaning_rules(result_of, files):
    fragments = [
        (file.path, frame)
        for file, frame in model.cleaned(files)
        if file.folder != "operation"
    ]
    expected = [
        cell
        for fragment in fragments
        for cell in model.expected_cells(*fragment, (str, float, datetime))
    ]
    assert_rows_equal(result_of("clean_default_feeds"), expected)


def test_consolidation_reports_each_fragment(result_of, files):
    assert_rows_equal(
        result_of("consolidate_fragments"), model.expected_consolidation(files)[0]
    )


def test_side_feed_report(result_of, files):
    assert_rows_equal(result_of("side_feed_job"), model.expected_report(files))


def test_schema_drift(result_of, files):
    frames_by_feed = defaultdict(list)
    for file in files:
        if file.status == "loaded":
            frames_by_feed[file.folder, model.feed_name(file.table[1])].append(
                file.frame.rename(columns=str.strip)
            )
    expected = []
    for feed, frames in frames_by_feed.items():
        for name in {name for frame in frames for name in frame} - {"Unnamed: 0"}:
            types_per_file = [
                set(map(type, frame[name])) for frame in frames if name in frame
            ]
            numeric_count, text_count = (
                sum(value_type in types for types in types_per_file)
                for value_type in (float, str)
            )
            drifted = len(types_per_file) < len(frames) or bool(
                numeric_count and text_count
            )
            expected.append(
                (
                    *feed,
                    name,
                    len(frames),
                    len(types_per_file),
                    numeric_count,
                    text_count,
                    drifted,
                )
            )
    assert_rows_equal(result_of("feed_schema_drift"), expected)


def test_merged_tables_replace_their_fragments(spark, awkward, warehouse):
    jobs.consolidate_fragments(spark, awkward, warehouse.root)
    layer = FeedLayer(warehouse, CLEANED_LAYER)
    schema = "operation_staging_cleaned"
    merged_df = layer.read_table(schema, "delays_concat")
    assert merged_df.columns == [
        "order_id",
        "delay in days",
        "source_file",
        "original_table_name",
    ]
    assert collect_sorted_rows(merged_df.filter("order_id = 'O2'")) == [
        ("O2", "12500000.5", "delays_1.csv", "delays_1_cleaned"),
        ("O2", "12500000.5", "delays_2.csv", "delays_2_cleaned"),
    ]
    assert collect_sorted_rows(layer.read_table(schema, "delays_4_cleaned")) == [
        ("O1", None, "delays_4.csv")
    ]
    with pytest.raises(LookupError):
        layer.read_table(schema, "delays_1_cleaned")


def test_side_feed_rerun_overwrites_all_tables(spark, tmp_path, output):
    jobs.side_feed_job(
        spark,
        write_source(
            tmp_path / "a", landing_files=[make_landing_row("x/old.csv", "a\n1\n")]
        ),
        output,
    )
    second_source = write_source(
        tmp_path / "b", landing_files=[make_landing_row("x/new.csv", "a\n1\n")]
    )
    assert collect_sorted_rows(
        jobs.side_feed_job(spark, second_source, output).select("table_name").distinct()
    ) == [("new_cleaned",)]


def test_cleaning_keeps_columns_with_colliding_names(spark, tmp_path):
    files = [
        make_landing_row("operation/t.csv", "a, a,source_file\n1,2,x\n"),
        make_landing_row("business/t.csv", "b,B\n1,2\n"),
    ]
    report_df = jobs.side_feed_job(spark, write_source(tmp_path, landing_files=files))
    expected_names = [
        "B",
        "B.1",
        "SOURCE_FILE",
        "a",
        "a.1",
        "source_file",
        "source_file.own",
    ]
    assert sorted(row.column_name for row in report_df.collect()) == expected_names


def test_second_load_overwrites_only_tables_with_same_name(spark, tmp_path, warehouse):
    loads = [
        make_landing_row("x/a.csv", "n\n1\n"),
        make_landing_row("x/b.csv", "n\n2\n"),
    ], [make_landing_row("x/A.json", '[{"t": "new"}]')]
    for i, files in enumerate(loads):
        ingest_tolerantly(
            landing_files(spark, write_source(tmp_path / str(i), landing_files=files)),
            warehouse,
        )
    raw_layer = FeedLayer(warehouse, RAW_LAYER)
    assert collect_sorted_rows(raw_layer.read_table("x_staging", "a")) == [
        ("new", "A.json")
    ]
    assert collect_sorted_rows(raw_layer.read_table("x_staging", "b")) == [
        (2.0, "b.csv")
    ]
    assert raw_layer.read().rows.count() == 2


def test_strict_ingest_reports_unreadable_file_and_excludes_its_folder(
    spark, awkward, warehouse
):
    with pytest.raises(UnreadableFileError, match="marketing/empty.csv"):
        ingest_strictly(landing_files(spark, awkward), warehouse)
    stored = FeedLayer(warehouse, RAW_LAYER).read()
    for df in (stored.tables, stored.rows):
        schemas = {row.schema_name for row in df.select("schema_name").collect()}
        assert "operation_staging" in schemas and "marketing_staging" not in schemas


def test_tolerant_ingest_reads_filesystem_directory(spark, tmp_path, warehouse):
    folder = tmp_path / "landing area"
    contents = {
        "x/a 100%.csv": "n\n1\n2\n",
        "x/a 100%.v2.csv": "n\n3\n",
        "x/empty +.csv": "",
        "x/old/b.csv": "n\n",
    }
    for age, (path, content) in enumerate(contents.items()):
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(content)
        os.utime(folder / path, (0, 1_700_000_000 - age))
    assert collect_sorted_rows(
        jobs.ingest_folders_tolerant(spark, str(folder), warehouse.root)
    ) == [
        ("x/a 100%.csv", "x_staging", "a_100%", "loaded", 2, 2),
        ("x/a 100%.v2.csv", "x_staging", "a_100%", "replaced", None, None),
        ("x/empty +.csv", "x_staging", "empty_+", "unreadable", None, None),
        ("x/old/b.csv", "x_staging", "b", "skipped", None, None),
    ]
    assert (
        "no header"
        in warehouse.read(FILE_LOG_TABLE).filter("status = 'unreadable'").first().error
    )


def test_pickle_files_require_opt_in(spark, awkward, warehouse):
    files_df = landing_files(spark, awkward)
    with pytest.raises(PermissionError):
        read_cells(files_df, "pkl")
    status_df = ingest_tolerantly(files_df, warehouse).filter(
        "file_path like '%.pkl' or file_path like '%.pickle'"
    )
    assert collect_sorted_rows(status_df.select("status").distinct()) == [("skipped",)]


def test_user_job_file_is_superseded_by_newer_file_in_another_format(spark, tmp_path):
    files = [
        make_landing_row("customer_management/user_job_1.csv", "user_id\nU1\n"),
        make_landing_row(
            "customer_management/User Job-1.xlsx",
            encode("xlsx", ["user_id"], [["U2"]]),
            day=2,
        ),
        make_landing_row(
            "customer_management/user_job_2.csv", "user_id,job_level\nU3,4\n"
        ),
    ]
    result_df = jobs.clean_user_job(spark, write_source(tmp_path, landing_files=files))
    assert collect_sorted_rows(result_df) == [
        ("U3", "UNKNOWN", "4", "user_job_2.csv", "user_job_2_cleaned")
    ]


def test_long_card_number_does_not_lose_precision(spark, tmp_path):
    # The card number is synthetic test data.
    files = [
        make_landing_row(
            "customer_management/user_credit_card.json",
            '[{"credit_card_number": 1000000000000000001}]',
        )
    ]
    result_df = jobs.clean_user_credit_card(
        spark, write_source(tmp_path, landing_files=files)
    )
    assert result_df.first().CREDIT_CARD_NUMBER == "1000000000000000001"


def test_ingest_reports_status_of_hidden_and_oversized_files(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(formats, "MOST_WHOLE_BYTES", 100)
    folder = tmp_path / "landing"
    (folder / "x").mkdir(parents=True)
    for name, row_count in {
        "_b.csv": 1,
        ".c.csv": 2,
        "big.csv": 100,
        "big.csv.bak": 100,
    }.items():
        (folder / "x" / name).write_text("n\n" + "1\n" * row_count)
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1"}):
        status_df = jobs.ingest_folders_tolerant(
            spark, str(folder), warehouse.root
        ).select("file_path", "status")
        stream_results = [
            jobs.stream_landing_ingest(spark, str(folder), str(tmp_path / "stream"))
            for _ in range(2)
        ]
    assert [status for _, status in collect_sorted_rows(status_df)] == [
        "loaded",
        "loaded",
        "unreadable",
        "skipped",
    ]
    assert (
        "too many"
        in warehouse.read(FILE_LOG_TABLE).filter("status = 'unreadable'").first().error
    )
    assert collect_sorted_rows(
        stream_results[1].select("source_file", "row_count")
    ) == [(".c.csv", 2), ("_b.csv", 1)]


def test_user_job_files_preserve_leading_and_trailing_zeros(spark, tmp_path):
    file = make_landing_row(
        "customer_management/user_job.csv",
        "user_id,job_title,job_level\n007,cook,1.10\n7,cook,1.1\n",
    )
    result_df = jobs.clean_user_job(spark, write_source(tmp_path, landing_files=[file]))
    assert collect_sorted_rows(result_df.select("USER_ID", "JOB_LEVEL")) == [
        ("007", "1.10"),
        ("7", "1.1"),
    ]


def test_fragments_are_cleaned_and_merged_in_bounded_partitions(
    spark, tmp_path, warehouse
):
    files = [
        make_landing_row(f"business/stock_{i}.csv", "item\na\nb\n") for i in range(60)
    ]
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.martwright.taskRows": "100",
        },
    ):
        jobs.consolidate_fragments(
            spark,
            write_source(tmp_path / "source", landing_files=files),
            warehouse.root,
        )
    rows_per_file_df = (
        spark.read.parquet(f"{warehouse.root}/{CLEANED_LAYER}/rows")
        .groupBy("_metadata.file_path")
        .count()
    )
    row_counts = [row["count"] for row in rows_per_file_df.collect()]
    assert sum(row_counts) == 240 and max(row_counts) <= 30
