"""Read and write CSV files in a single lossless dialect.

Fields are comma-separated and may be enclosed in double quotes, with embedded quotes doubled and
line breaks allowed. Backslashes are literal, and whitespace is never trimmed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, struct, to_csv
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from deskmart.functions.expressions import array_of, case_when, literal
from deskmart.operators.combine import aggregate, derive
from deskmart.sources.cells import Extract, timestamp_rejection_reasons, cast_tickets
from deskmart.sources.inputs import file_stream
from deskmart.sources.schemas import TICKET_CELLS_SCHEMA, TICKET_COLUMNS
from deskmart.sources.warehouse import Warehouse

DIALECT = {
    "quote": '"',
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Multiline CSV files are not splittable in Spark, so output is written as multiple
# part files that can be read in parallel.
RECORDS_PER_PART = 500_000

# Spark's reader fails on the entire file if any record has more fields than this.
_MAX_FIELDS = 100_000

# The directory name Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_CSV_FOLDERS = "csv"
_MALFORMED_RECORD_COLUMN = "_malformed_record"
_OPEN_QUOTE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}"|(?!")[^,\r\n]*+)'
_VALID_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{_MAX_FIELDS - 2}}}+\z"
)
_BYTE_ORDER_MARK = "\ufeff"
_PARTS_FOLDER = "regexp_extract(_metadata.file_path, '/file_name=([^/]+)/[^/]+$')"

# Parser states after a line: between records, inside a quoted field, after an unterminated record, or invalid.
_BETWEEN, _QUOTED, _UNENDED, _LOST = _STATES = range(4)


def csv_folder(warehouse: Warehouse, name: str) -> str:
    """Return the warehouse directory of the named CSV dataset."""
    return warehouse.path(f"{_CSV_FOLDERS}/{name}")


def publish_csv(df: DataFrame, warehouse: Warehouse, name: str) -> None:
    """Overwrite the named CSV dataset. Each part file has a header, and file names follow the row order."""
    writer = df.write.mode("overwrite").options(
        **DIALECT, header=True, maxRecordsPerFile=RECORDS_PER_PART
    )
    writer.csv(warehouse.claim(f"{_CSV_FOLDERS}/{name}"))


def success_marker_path(name: str) -> str:
    """Return the warehouse-relative path of the marker Spark writes once the CSV dataset is complete."""
    return f"{_CSV_FOLDERS}/{name}/_SUCCESS"


def read_csv(warehouse: Warehouse, name: str, schema: StructType) -> DataFrame:
    """Read a dataset written by `publish_csv`, failing on any record that does not match `schema`."""
    reader = warehouse.spark.read.schema(schema).options(
        **DIALECT, header=True, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(csv_folder(warehouse, name))


def unpack_records(records: DataFrame, warehouse: Warehouse, name: str) -> str:
    """Overwrite the named CSV dataset with files rebuilt from archived records and return its directory.

    Each source file becomes a `file_name=<name>` partition of ordered part files, so large files are
    written and read in parallel. A record with malformed quoting would corrupt subsequent records, so
    it is written as a single quoted field and the reader rejects only that record. Headers are dropped
    at this stage, where their exact text is known.
    """
    output_dir = warehouse.claim(f"{_CSV_FOLDERS}/{name}")
    quoted_record = """concat('"', replace(record_text, '"', '""'), '"')"""
    sanitized_record = f"if(record_text RLIKE {literal(_VALID_RECORD_PATTERN)}, record_text, {quoted_record})"
    # The reader strips a byte order mark at the start of a part file; a leading empty line preserves it.
    bom_guard = f"if(startswith(record_text, {literal(_BYTE_ORDER_MARK)}), {literal(DIALECT['lineSep'])}, '')"
    (
        records.filter(records["record_text"] != ",".join(TICKET_COLUMNS))
        .repartitionByRange("file_name", "record_id")
        .sortWithinPartitions("file_name", "record_id")
        .selectExpr("file_name", f"concat({bom_guard}, {sanitized_record}) AS line")
        .write.mode("overwrite")
        .options(maxRecordsPerFile=RECORDS_PER_PART, partitionOverwriteMode="static")
        .partitionBy("file_name")
        .text(output_dir)
    )
    return output_dir


def read_ticket_files(
    spark: SparkSession, input_dir: str, line_sep: str = "\n"
) -> DataFrame:
    """Read the ticket extracts in `input_dir` as string columns, adding `file_name` and `file_path`."""
    return _read_ticket_records(spark.read, input_dir, line_sep)


def stream_ticket_files(
    spark: SparkSession,
    input_dir: str,
    line_sep: str = "\n",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the same records as `read_ticket_files`, processing each file once."""
    return _read_ticket_records(
        file_stream(spark, files_per_batch), input_dir, line_sep
    )


def find_malformed_files(
    spark: SparkSession,
    input_dir: str,
    line_sep: str,
    file_paths: Sequence[str] | None = None,
) -> DataFrame:
    """The `file_path` of each file, of all or `among` some, with broken quoting or with another line end.

    Each line says, for every state that a reader may be in before it, where the reader is after it.
    These moves are chained within each split of a file, and then across its splits.
    """

    def next_state(line: str) -> str:
        end_states = {_FIELD_PATTERN: _UNENDED, _OPEN_QUOTE_PATTERN: _QUOTED} | {
            _FIELD_PATTERN + line_sep.removesuffix("\n"): _BETWEEN
        }
        patterns = {
            literal(rf"\A(?:{_FIELD_PATTERN},)*+{ending}\z"): state
            for ending, state in end_states.items()
        }
        return case_when(
            {f"{line} RLIKE {pattern}": state for pattern, state in patterns.items()},
            _LOST,
        )

    def compose_transitions(order_by: str) -> str:
        transitions = f"sort_array(collect_list(struct({order_by}, moves))).moves"
        return f"aggregate({transitions}, {array_of(_STATES)}, (states, step) -> transform(states, state -> step[state]))"

    quoted_continuation = """concat('"', value)"""
    lines_df = spark.read.text(
        input_dir, lineSep="\n", recursiveFileLookup=True
    ).selectExpr("_metadata.file_path", "_metadata.file_block_start AS split", "value")
    lines_df = derive(
        (
            lines_df
            if file_paths is None
            else lines_df.filter(col("file_path").isin(*file_paths))
        ),
        line="monotonically_increasing_id()",
        moves=f"array({next_state('value')}, {next_state(quoted_continuation)}, {_LOST}, {_LOST})",
    )
    splits_df = aggregate(
        lines_df, ["file_path", "split"], moves=compose_transitions("line")
    )
    files_df = aggregate(splits_df, ["file_path"], moves=compose_transitions("split"))
    return files_df.filter(f"moves[{_BETWEEN}] IN ({_QUOTED}, {_LOST})").select(
        "file_path"
    )


def split_records(records: DataFrame, is_damaged: str = "false") -> Extract:
    """Split ticket records into typed and rejected rows, both with `file_name`. `is_damaged` flags malformed files."""
    rejection_reasons = {
        is_damaged: "damaged_file",
        f"{_MALFORMED_RECORD_COLUMN} IS NOT NULL": "wrong_field_count",
        **timestamp_rejection_reasons(),
    }
    validated_df = derive(records, reason=case_when(rejection_reasons))
    record_text = coalesce(
        _MALFORMED_RECORD_COLUMN, to_csv(struct(*TICKET_COLUMNS), DIALECT)
    )
    return Extract(
        accepted=cast_tickets(validated_df.filter("reason IS NULL"), "file_name"),
        rejected=validated_df.filter("reason IS NOT NULL").select(
            "file_name", "reason", record_text.alias("record_text")
        ),
    )


def _read_ticket_records(
    reader: DataFrameReader | DataStreamReader, input_dir: str, line_sep: str
) -> DataFrame:
    # Detect headers by content, not position, because files may be concatenated. Unpacked part files have none.
    schema = StructType(
        [*TICKET_CELLS_SCHEMA, StructField(_MALFORMED_RECORD_COLUMN, StringType())]
    )
    options = DIALECT | {
        "lineSep": line_sep,
        "maxColumns": _MAX_FIELDS,
        "columnNameOfCorruptRecord": _MALFORMED_RECORD_COLUMN,
    }
    records = (
        reader.schema(schema)
        .options(**options, multiLine=True, recursiveFileLookup=True)
        .csv(input_dir)
    )
    is_header = f"array({', '.join(TICKET_COLUMNS)}) <=> {array_of(TICKET_COLUMNS)} AND {_MALFORMED_RECORD_COLUMN} IS NULL"
    with_source_df = derive(
        records, file_name=_file_name(), file_path="_metadata.file_path"
    )
    return with_source_df.filter(f"NOT ({is_header} AND {_PARTS_FOLDER} = '')")


def _file_name() -> str:
    """Return a SQL expression for a record's source file name, resolving unpacked parts to their original file."""
    return f"""
        CASE {_PARTS_FOLDER}
            WHEN '' THEN {_url_decode("_metadata.file_name")}
            WHEN {literal(_HIVE_DEFAULT_PARTITION)} THEN ''
            ELSE {_url_decode(_url_decode(_PARTS_FOLDER))}
        END
    """


def _url_decode(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"
