"""Tests for delimited files, deliveries and stored tables. All malformed inputs are synthetic."""

import csv
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tenura import Delivery
from tenura.errors import DataCheckError, MissingInputError, UnsupportedFormatError
from tenura.functions.expressions import with_expressions
from tenura.plans.landing import land_export, with_landed_export
from tenura.sources.delimited import Dialect, read_delimited
from tenura.sources.literals import create_dataframe
from tenura.sources.schemas import EXPORT_FIELDS
from tenura.sources.scratch import get_checkpoint_dir
from tests.support import executed_plan, collect_by_key, write_text_dataset

EDGE_CASE_VALUES = [
    " 007 ",
    "a;b",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\",
    '\\"',
    "x\ny",
    "x\r\ny",
    "x\ry",
]
EDGE_CASE_VALUES += ["é", "NA", "null", "#1", "code", "\t.", "20250101\r", "ends\r\n"]


def write_csv(path, rows, encoding="utf-8-sig", line_end="\n", **dialect):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file, delimiter=";", lineterminator=line_end, **dialect).writerows(
            rows
        )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("files", [1, 3])
def test_read_preserves_values_regardless_of_file_count(
    spark, tmp_path, files, line_end
):
    rows = list(enumerate([*EDGE_CASE_VALUES, "", "NULL", " NULL\t"]))
    for file_index in range(files):
        header = [" " * file_index + "LINE_NO", " Code "]
        write_csv(
            tmp_path / f"{file_index}.csv",
            [header, *rows[file_index::files]],
            line_end=line_end,
        )
    actual = collect_by_key(
        read_delimited(spark, str(tmp_path), ["code"]), "line_no", "code"
    )
    assert actual == dict(enumerate([*EDGE_CASE_VALUES, None, None, None]))


def test_reads_latin_1_and_quoted_headers(spark, tmp_path):
    rows = [["LINE_NO", "CODE"], [1, "Dépôt"]]
    write_csv(tmp_path / "latin" / "a.csv", rows, "latin-1")
    write_csv(tmp_path / "quoted" / "a.csv", rows, quoting=csv.QUOTE_ALL)
    for folder, encoding in (("latin", "latin-1"), ("quoted", "UTF-8")):
        df = read_delimited(spark, str(tmp_path / folder), [], Dialect(encoding))
        assert df.collect() == [(1, "Dépôt")]
    with pytest.raises(UnsupportedFormatError):
        Dialect("utf-16")


@pytest.mark.parametrize("line_breaks", [True, False])
def test_generated_line_numbers_are_ordered_by_file_name_not_size(
    spark, tmp_path, line_breaks
):
    codes = ["z", "code", *(f"row {i}" for i in range(500))]
    write_csv(tmp_path / "part-1.csv", [["CODE"], *zip(codes[:2])], line_end="\r\n")
    write_csv(tmp_path / "part-2.csv", [[" CODE"], *zip(codes[2:])], line_end="\r\n")
    df = read_delimited(
        spark, str(tmp_path), ["line_no", "code"], Dialect(line_breaks=line_breaks)
    )
    assert collect_by_key(df, "line_no", "code") == dict(enumerate(codes, 1))


@pytest.mark.parametrize("line_breaks", [True, False])
def test_large_file_is_split_into_multiple_partitions(spark, tmp_path, line_breaks):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
    write_csv(tmp_path / "a.csv", [["CODE"], *zip(range(1, 150_001))])
    df = read_delimited(
        session, str(tmp_path), ["code"], Dialect(line_breaks=line_breaks)
    )
    counts_df = (
        with_expressions(df, task="spark_partition_id()")
        .groupBy("task")
        .agg(F.expr("count_if(line_no = code)"))
    )
    match_counts = [count for _, count in counts_df.collect()]
    assert len(match_counts) > 2 and sum(match_counts) == 150_000


@pytest.mark.parametrize("first_column", ["LINE_NO", "N"])
@pytest.mark.parametrize(
    "damaged", ["2;a;b;surplus", "2;short", '2;"open;b', '2;a;"open', '2;"a;b\n3;"c;d']
)
def test_malformed_record_raises_with_file_name(spark, tmp_path, first_column, damaged):
    (tmp_path / "damaged.csv").write_text(
        f"{first_column};A;B\n1;a;b\n{damaged}\n8;a;b\n9;a;b\n"
    )
    with pytest.raises(Exception, match="damaged.csv"):
        read_delimited(spark, str(tmp_path), ["a"]).select("a").collect()


def test_quote_inside_unquoted_value_is_read_literally(spark, tmp_path):
    (tmp_path / "a.csv").write_text('LINE_NO;A\n1;5" disk\n2;b\n')
    assert collect_by_key(
        read_delimited(spark, str(tmp_path), ["a"]), "line_no", "a"
    ) == {1: '5" disk', 2: "b"}


def test_read_rejects_files_with_different_line_endings(spark, tmp_path):
    write_csv(tmp_path / "1.csv", [["LINE_NO", "A"], [1, "a" * 50]])
    write_csv(tmp_path / "2.csv", [["LINE_NO", "A"], [2, "a"]], line_end="\r\n")
    with pytest.raises(PySparkException, match="2.csv.*line end"):
        read_delimited(spark, str(tmp_path), ["a"]).collect()


@pytest.mark.parametrize(
    "other_file",
    [
        [["LINE_NO", "B", "A"], [2, "b", "a"]],
        [["X", "A", "B"]],
        [["LINE_NO", "A", "B"], ["two", 1, 1]],
    ],
)
def test_read_rejects_mismatched_header_or_invalid_line_number(
    spark, tmp_path, other_file
):
    write_csv(tmp_path / "1.csv", [["LINE_NO", "A", "B"], [1, "a" * 50, "b"]])
    write_csv(tmp_path / "2.csv", other_file)
    with pytest.raises(PySparkException, match="header|line_no"):
        read_delimited(spark, str(tmp_path), ["a", "b"]).collect()


def test_landing_reports_missing_columns_and_overwrites_table(store, tmp_path):
    input_dir = tmp_path / "files"
    write_csv(input_dir / "a.csv", [EXPORT_FIELDS[:-2]])
    with pytest.raises(MissingInputError, match="startdate, maturitydate"):
        land_export(str(input_dir), store)
    for customer_no in ("1", "2"):
        write_csv(
            input_dir / "a.csv", [EXPORT_FIELDS, [customer_no] * len(EXPORT_FIELDS)]
        )
        assert [
            row.customer_no for row in land_export(str(input_dir), store).collect()
        ] == [customer_no]
    landed_delivery = with_landed_export(Delivery(store.spark, tmp_path), store)
    assert landed_delivery.export().first().customer_no == "2"


def test_delivery_reads_csv_and_parquet_and_reports_invalid_inputs(spark, tmp_path):
    write_csv(
        tmp_path / "ref_branch.csv", [["ACCOUNT_OFFICER", "AREA"], ["013", "North"]]
    )
    write_text_dataset(tmp_path / "ref_lob.parquet", [" TARGET_CODE"], [])
    (tmp_path / "ref_currency.xlsx").touch()
    delivery = Delivery(spark, tmp_path)
    assert delivery.read("ref_branch").drop("line_no").collect() == [("013", "North")]
    with pytest.raises(MissingInputError, match="columns: target_description$"):
        delivery.read("ref_lob")
    with pytest.raises(UnsupportedFormatError):
        delivery.read("ref_currency")
    with pytest.raises(MissingInputError, match="no dataset"):
        delivery.read("score_feed")


def test_csv_table_round_trip_is_lossless(spark, store):
    rows = [
        (n, text, 0.1 * n, date(1900, 1, 1))
        for n, text in enumerate([*EDGE_CASE_VALUES, "", None])
    ]
    df = create_dataframe(spark, rows, "n int, text string, number double, day date")
    assert sorted(map(tuple, store.csv("sample").replace(df).collect())) == rows


def test_failed_write_or_check_leaves_table_unchanged(spark, store):
    def fail_check(written_df):
        raise DataCheckError(f"{written_df.count()} rows")

    table = store.table("ids")
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter("assert_true(id < 8) IS NULL"))
    with pytest.raises(DataCheckError, match="5 rows"):
        table.replace(spark.range(5), check=fail_check)
    assert (table.version(), table.read().count()) == (1, 3)


def test_table_can_be_overwritten_from_its_own_data(spark, store):
    table = store.table("ids")
    original_df = table.replace(spark.range(3))
    table.replace(with_expressions(original_df, id="id + 10"))
    assert sorted(row.id for row in table.append(original_df).collect()) == [
        0,
        1,
        2,
        10,
        11,
        12,
    ]


def test_replace_partitions_does_not_rewrite_other_partitions(spark, store):
    table = store.table("days")
    schema = "day int, value string"
    table.replace(create_dataframe(spark, [(1, "old"), (2, "old")], schema), "day")
    first_day_files = table.read([1]).inputFiles()
    df = table.replace_partitions(
        create_dataframe(spark, [(2, "new"), (3, "new")], schema), "day"
    )
    assert collect_by_key(df, "day", "value") == {1: "old", 2: "new", 3: "new"}
    assert table.read([1]).inputFiles() == first_day_files
    assert table.read([9]).count() == 0


def test_draft_writes_are_isolated_until_commit(spark, store):
    store.table("ids").replace(spark.range(1))
    with pytest.raises(DataCheckError), store.draft() as draft:
        assert draft.table("ids").append(spark.range(2)).count() == 3
        raise DataCheckError("made-up failure")
    with store.draft() as draft:
        draft.table("ids").append(draft.table("new").replace(spark.range(4)))
        assert (
            store.table("ids").read().count() == 1 and not store.table("new").exists()
        )
    assert [store.table(name).read().count() for name in ("ids", "new")] == [5, 4]


def test_concurrent_write_conflict_rejects_later_commit(spark, store):
    table = store.table("ids")
    with pytest.raises(FileExistsError):
        table.replace(
            spark.range(1), check=lambda written_df: table.replace(spark.range(2))
        )
    assert table.read().count() == 2


def test_get_checkpoint_dir_uses_configured_directory(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_checkpoint_dir(spark)


def session_without_checkpoint_folder(master, **conf):
    session = Mock(conf=conf)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session_without_checkpoint_folder("yarn"))

    configured_session = session_without_checkpoint_folder(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared"}
    )
    get_checkpoint_dir(configured_session)
    configured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )

    local_session = session_without_checkpoint_folder("local[2]")
    get_checkpoint_dir(local_session)
    assert Path(*local_session.sparkContext.setCheckpointDir.call_args.args).is_dir()


def test_many_small_files_are_read_without_a_shuffle(spark, tmp_path):
    line_numbers = range(10, 12 + spark.sparkContext.defaultParallelism)
    for line_no in line_numbers:
        write_csv(
            tmp_path / f"part-{line_no}.csv", [["LINE_NO", "CODE"], [line_no, "x\ny"]]
        )
    df = read_delimited(spark, str(tmp_path), ["code"])
    assert "Exchange" not in executed_plan(df)
    assert collect_by_key(df, "line_no", "code") == dict.fromkeys(line_numbers, "x\ny")
