"""Tests for the CSV reader, compared against a character-by-character reference parser."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tablewash.functions.names import make_header_unique, make_names_unique
from tablewash.operators import csv_columns, csv_reports
from tablewash.sources.csv_files import CsvFiles, is_record, read_csv
from tablewash.sources.decoding import TextDecoder
from tablewash.sources.folders import Folder
from tests.brute_force import parse_csv_records
from tests.helpers import assert_same_rows, make_folder_with_files, collect_rows, table

# Synthetic, intentionally malformed CSV files.
EDGE_CASE_FILES = {
    "empty.csv": "",
    "blank lines.csv": "\n\r\n\n" * 9,
    "only a mark.csv": "\ufeff",
    "header only.csv": "a,b",
    "late header.csv": "\ufeff" + "\n" * 40 + '"a\nb",c\n1,2',
    "_hidden.csv": 'a,b\r\n"x\r\ny","""q"""\r\n\r\n,\r\n""\r\n',
    ".dotted [1] 5%: (copy).csv": 'a\n5" nail,back\\slash\\\n"closed"tail"s,lone\rreturn\n \n',
    "unclosed.csv": 'a,b\n1,"runs\nto the,\nend\n',
    "проба 🩺.csv": 'имя,再検\n"🩺\n🩺",é\u2028\x85\x00\n\ufeffsecond mark,x\n',
}


def generate_random_files(n_files):
    rng = random.Random(4)
    tokens = [
        "a",
        "bc",
        "é",
        "🩺",
        " ",
        ",",
        ",",
        '"',
        '""',
        ',"',
        '"\n',
        "\n",
        "\n",
        "\r\n",
        "\r",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(120))) for _ in range(n_files)]
    return {f"{i}.csv": text for i, text in enumerate(texts)}


def assert_records_match(files, contents):
    parsed = {name: parse_csv_records(text) for name, text in contents.items()}
    headers = [
        (name, len(contents[name].encode()), (records or [[]])[0], None)
        for name, records in parsed.items()
    ]
    assert_same_rows(files.headers, headers)
    expected = [
        (name, record_no, fields if record_no else None)
        for name, records in parsed.items()
        for record_no, fields in enumerate(records or [[]])
    ]
    assert_same_rows(files.rows().select("file_name", "record_no", "fields"), expected)


def in_table(spark, contents, **options):
    return CsvFiles.in_table(
        table(spark, "file_name string, content string", contents.items()), **options
    )


@pytest.mark.parametrize("piece_bytes", [1, 7, 40, 10_000])
def test_records_are_independent_of_split_size(spark, tmp_path, piece_bytes):
    contents = EDGE_CASE_FILES | generate_random_files(150)
    folder = make_folder_with_files(spark, tmp_path, contents)
    assert_records_match(
        CsvFiles.listed(folder, folder.files(spark), piece_bytes), contents
    )


@pytest.mark.parametrize("records_per_piece", [1, 3, 10_000])
def test_files_stored_in_table_match_reference_parser(spark, records_per_piece):
    contents = EDGE_CASE_FILES | generate_random_files(150)
    assert_records_match(
        in_table(spark, contents, records_per_piece=records_per_piece), contents
    )


def test_large_fields_and_records_are_not_truncated(spark, tmp_path):
    contents = {
        "long.csv": 'a\n"' + 'x""\n' * 200_000 + '"\n',
        "wide.csv": "a\n" + '"x",' * 50_000,
    }
    folder = make_folder_with_files(spark, tmp_path, contents)
    assert_records_match(
        CsvFiles.listed(folder, folder.files(spark), piece_bytes=100_000), contents
    )


def test_large_file_is_split_across_partitions(spark, tmp_path):
    folder = make_folder_with_files(
        spark, tmp_path, {"large.csv": "a,b\n" + '1,"two\nlines"\n' * 20_000}
    )
    records_df = (
        CsvFiles.listed(folder, folder.files(spark), piece_bytes=2_000)
        .rows()
        .where(is_record())
    )
    partition_sizes = [
        n for _, n in collect_rows(records_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) <= 2 * 20_000 / spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("piece_bytes", [8, 10_000])
def test_unreadable_file_is_rejected_without_affecting_other_files(
    spark, tmp_path, piece_bytes
):
    # latin.csv intentionally contains invalid UTF-8.
    folder = make_folder_with_files(
        spark,
        tmp_path,
        {"good.csv": "a\n1\n", "latin.csv": b"a\n" + b"1\n" * 30 + b"caf\xe9\n"},
    )
    folder = replace(folder, decoding=TextDecoder(strict=True))
    listing_df = folder.files(spark).unionByName(folder.file(spark, "gone.csv"))
    assert_same_rows(
        CsvFiles.listed(folder, listing_df, piece_bytes)
        .rows()
        .select("file_name", "record_no", "problem"),
        [
            ("good.csv", 0, None),
            ("good.csv", 1, None),
            ("latin.csv", 0, "the file is not UTF-8"),
            ("gone.csv", 0, "the file does not exist"),
        ],
    )


@pytest.mark.parametrize("piece_bytes", [7, 10_000])
@pytest.mark.parametrize(
    ("written_as", "decoding"),
    [
        ("utf-16", TextDecoder("UTF-16")),
        ("utf-16-be", TextDecoder("UTF-16BE")),
        ("latin-1", TextDecoder("ISO-8859-1")),
        ("latin-1", TextDecoder()),
    ],
)
def test_non_utf8_encodings_preserve_record_boundaries(
    spark, tmp_path, written_as, decoding, piece_bytes
):
    # In UTF-16 these characters contain a line feed byte (0x0A), sometimes next to a zero byte.
    texts = {
        "bytes.csv": 'é,b\n"\u0a41\u0100\u0a41\n\u010a",é\n' * 9
    } | generate_random_files(40)
    encoded_files = {
        name: text.encode(written_as, "replace") for name, text in texts.items()
    }
    folder = replace(
        make_folder_with_files(spark, tmp_path, encoded_files), decoding=decoding
    )
    expected = [
        (name, record_no, fields)
        for name, content in encoded_files.items()
        for record_no, fields in enumerate(
            parse_csv_records(content.decode(decoding.encoding, "replace"))[1:], start=1
        )
    ]
    records_df = (
        CsvFiles.listed(folder, folder.files(spark), piece_bytes)
        .rows()
        .where(is_record())
    )
    assert_same_rows(records_df.select("file_name", "record_no", "fields"), expected)


def test_reads_headers_of_any_length_without_full_scan(spark, tmp_path):
    class ReadLimitedDecoder(TextDecoder):
        def read_lines(self, stream, *args):
            text = super().read_lines(stream, *args)
            if stream.tell() > 20_000:
                raise PermissionError("too far, as made up for the test")
            return text

    records = "1,2\n" * 50_000
    contents = {
        "short.csv": f"a,b\n{records}",
        "long.csv": "\n" * 2000 + '"' + "a\n" * 3000 + f'",b\n{records}',
    }
    folder = replace(
        make_folder_with_files(spark, tmp_path, contents), decoding=ReadLimitedDecoder()
    )
    headers_df = CsvFiles.in_folder(spark, folder).headers.select("header", "problem")
    assert_same_rows(headers_df, [(["a", "b"], None), (["a\n" * 3000, "b"], None)])


def test_s3_folder_uses_session_endpoint_and_credentials(spark, monkeypatch):
    # Dummy credentials for testing.
    hadoop_conf = {
        "fs.s3a.endpoint": "storage.example.org:9000",
        "fs.s3a.access.key": "made-up-id",
        "fs.s3a.secret.key": "made-up-secret",
        "fs.s3a.connection.ssl.enabled": "false",
    }
    monkeypatch.setattr(
        "tablewash.sources.folders.hadoop_setting", lambda _, key: hadoop_conf.get(key)
    )
    monkeypatch.setattr("pyarrow.fs.S3FileSystem", dict)
    bucket = Folder.at(spark, "s3a://raw/clinic/")
    assert bucket.path("a.csv") == "raw/clinic/a.csv"
    assert bucket.filesystem == {
        "endpoint_override": "storage.example.org:9000",
        "region": None,
        "access_key": "made-up-id",
        "secret_key": "made-up-secret",
        "session_token": None,
        "scheme": "http",
    }


def test_reads_only_files_with_csv_extension(spark, tmp_path):
    folder = make_folder_with_files(
        spark,
        tmp_path,
        dict.fromkeys(["a.csv", "B.CSV", "c.csv.bak", "old.csv/d.csv"], "x\n1\n"),
    )
    assert_same_rows(
        csv_reports.summarize_files(CsvFiles.in_folder(spark, folder)),
        [("a.csv", 4, 1, 1)],
    )
    assert_same_rows(
        CsvFiles.in_folder(spark, folder, recursive=True).headers.select("file_name"),
        [("a.csv",), ("old.csv/d.csv",)],
    )


def test_lists_files_recursively_and_raises_on_missing_folder(spark, tmp_path):
    contents = {"top": "1", "a/b/c/_deep": "22", "a/b/.empty": "", "z/ü 1": "333"}
    folder = make_folder_with_files(spark, tmp_path, contents)
    (tmp_path / "a" / "nothing").mkdir()
    assert_same_rows(
        folder.files(spark, recursive=True),
        [(name, len(text)) for name, text in contents.items()],
    )
    with pytest.raises(FileNotFoundError, match="There is no folder"):
        Folder.at(spark, str(tmp_path / "absent")).files(spark)


def test_aligns_columns_by_first_matching_sanitized_name(spark):
    files = in_table(spark, {"1": "p,q\n1,2", "2": " Q?,P,q\n3,4,5", "3": "q,p\n6"})
    aligned_df = files.aligned(["p", "q"]).where(is_record()).select("p", "q")
    assert_same_rows(aligned_df, [("1", "2"), ("4", "3"), (None, "6")])


def test_preview_spans_multiple_splits(spark):
    preview_df = csv_reports.preview(
        in_table(spark, {"f": "a\n1\n2\n3\n4\n5"}, records_per_piece=2)
    )
    assert_same_rows(
        preview_df,
        [("f", record_no, 1, "a", str(record_no)) for record_no in (1, 2, 3)],
    )


@pytest.mark.parametrize(
    ("raw", "expected"),
    [
        (
            ["race:Asian", "Price ($)", "a b", "a-b", "возраст"],
            ["race_Asian", "Price", "a_b", "a_b_2", "col_5"],
        ),
        (["x_2", "x", "X", "x", "x_2"], ["x_2", "x", "X_3", "x_4", "x_2_2"]),
        (["col_2", "", "__a__b__"], ["col_2", "col_2_2", "a__b"]),
    ],
)
def test_column_names_are_sanitized_and_unique(spark, raw, expected):
    assert make_names_unique(raw) == expected
    assert (
        table(spark, "header array<string>", [(raw,)])
        .select(make_header_unique(F.col("header")))
        .first()[0]
        == expected
    )


def test_infers_narrowest_type_that_fits_all_values(spark):
    cases = {
        "1|-2147483648|+7|000000000000001": "int",
        "1|2147483648": "bigint",
        "1|9223372036854775808": "decimal",
        "1|" + "9" * 39: "double",
        "1| 2": "double",
        "1|NaN|.5|1e3": "double",
        "TRUE|false": "boolean",
        "2024-02-29": "date",
        "2024-02-29|2024-03-01T23:59:59": "timestamp",
        "2023-02-29": "string",
        "2024-03-01 24:00:00": "string",
        "1|true": "string",
        '""': "string",
    }
    files = in_table(
        spark, {values: "x\n" + values.replace("|", "\n") for values in cases}
    )
    assert (
        dict(collect_rows(csv_columns.infer_types(files).select("file_name", "dtype")))
        == cases
    )


def test_read_csv_infers_schema_with_native_spark_reader(spark, tmp_path):
    folder = make_folder_with_files(
        spark, tmp_path, {"one.csv": 'weight (kg),note\n70.5,"a ""b"",\nc"\n'}
    )
    df = read_csv(spark, f"{folder.uri}/one.csv")
    assert df.dtypes == [("weight_kg", "double"), ("note", "string")]
    assert_same_rows(df, [(70.5, 'a "b",\nc')])
