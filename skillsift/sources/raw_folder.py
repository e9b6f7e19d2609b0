"""Read and write the raw folder, where each file is one JSON object with a batch of postings.

Only top-level files ending in ``.json`` are batch files. Batch readers return one row per file
with ``file_path``, ``readable`` and the batch fields, which are all null for an unreadable file.
"""

import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode_outer,
    floor,
    from_json,
    get,
    lag,
    lead,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    replace,
    sort_array,
    struct,
    to_json,
    transform,
    url_decode,
    when,
)

from skillsift.functions.stamps import batch_file_name
from skillsift.operators.ordering import SlicedWindow
from skillsift.schema import (
    BATCH_SCHEMA,
    BATCH_HEADER_SCHEMA,
    BATCH_KEY,
    FIELD_PATHS,
    POSTING_SCHEMA,
)
from skillsift.sources import named_files, storage
from skillsift.sources.dataset import file_stream
from skillsift.workspace import materialise

SUFFIX = ".json"
# Session config key for the size above which a file's ids are read by multiple tasks.
WHOLE_FILE_BYTES = "spark.skillsift.wholeFileBytes"

_DEFAULT_WHOLE_FILE_BYTES = 16 << 20
_WHOLE_FILE_READ_OPTIONS = {
    "format": "binaryFile",
    "pathGlobFilter": f"*{SUFFIX}",
    # Disable partition discovery for sub-folders such as 'day=1'.
    "recursiveFileLookup": True,
    # Raw files on a mounted disk have no checksum files, and the lookup fails on names with a ':'.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "complaint",
}
# Random sentinel key that cannot collide with a key in the input.
_END_MARKER = f"end_{uuid.uuid4().hex}"


def is_batch_file(file_path: Column) -> Column:
    """Return whether a path relative to the raw folder is a top-level JSON file."""
    return file_path.endswith(SUFFIX) & ~file_path.contains("/")


def parse_batches(
    files: DataFrame,
    fields: Iterable[str] | None = None,
    keep_cols: Sequence[str] = ("file_path",),
) -> DataFrame:
    """Parse ``body`` with the batch schema. Salaries may be numeric; unknown fields are ignored.

    A file is readable if it contains exactly one complete JSON object. Spark's parser returns
    partial results and ignores trailing content, so the text is wrapped in an array with a sentinel
    that must parse as the second and last element. Corrupt records are parsed again without type
    conversion to distinguish syntax errors from type mismatches. Each posting is then parsed
    individually, so an invalid posting does not affect the others.

    ``fields`` optionally selects the flattened fields to parse; the others are left null.
    """
    posting_schema = POSTING_SCHEMA
    for name in FIELD_PATHS.keys() - set(FIELD_PATHS if fields is None else fields):
        posting_schema = re.sub(
            rf"\b{FIELD_PATHS[name].split('.')[-1]}\b",
            f"{name}_{_END_MARKER}",
            posting_schema,
        )

    def parse_body(schema: str) -> Column:
        text = concat(lit('{"values":['), "body", lit(f',{{"{_END_MARKER}":true}}]}}'))
        wrapper_schema = (
            f"values ARRAY<STRUCT<{schema}, {_END_MARKER} BOOLEAN>>, complaint STRING"
        )
        return transform(
            array(from_json(text, wrapper_schema, _JSON_OPTIONS)), _extract_single_value
        )

    def parse_each_posting(batch: Column) -> Column:
        elements = from_json(batch["jobs"], "ARRAY<STRING>", _JSON_OPTIONS)
        jobs = transform(
            elements, lambda element: from_json(element, posting_schema, _JSON_OPTIONS)
        )
        total = batch["total_results"].try_cast("long")
        return batch.withField("total_results", total).withField("jobs", jobs)

    typed = parse_body(f"{BATCH_HEADER_SCHEMA}, jobs ARRAY<STRUCT<{posting_schema}>>")
    untyped = parse_body(
        "query STRING, fetched_at STRING, total_results STRING, jobs STRING"
    )
    batch = coalesce(typed[0], transform(untyped, parse_each_posting)[0]).cast(
        f"STRUCT<{BATCH_SCHEMA}>"
    )
    # The explode blocks predicate pushdown, so a downstream filter does not parse the file again.
    exploded_batch = explode_outer(
        array(when(col("body").rlike(r"^\s*\{"), batch))
    ).alias("batch")
    readable = col("batch").isNotNull().alias("readable")
    return files.select(*keep_cols, exploded_batch).select(
        *keep_cols, readable, "batch.*"
    )


def list_batch_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return ``file_path`` and ``n_bytes`` for every batch file without opening it."""
    return named_files.list_files(spark, raw_dir, SUFFIX)


def read_bodies(
    spark: SparkSession, raw_dir: str, allow_empty: bool = False
) -> DataFrame:
    """Return ``file_path`` and ``body`` for every non-empty batch file.

    Raises ``FileNotFoundError`` if there are no batch files, unless ``allow_empty`` is set.
    """
    if not (allow_empty or storage.has_file(spark, raw_dir, SUFFIX)):
        raise FileNotFoundError(f"{raw_dir} holds no {SUFFIX} file")
    return _filter_top_level_files(
        spark.read.load(raw_dir, **_WHOLE_FILE_READ_OPTIONS), raw_dir
    )


def read_batches(
    spark: SparkSession,
    raw_dir: str,
    allow_empty: bool = False,
    fields: Iterable[str] | None = None,
) -> DataFrame:
    """Read batch files with :func:`read_bodies` and parse them with :func:`parse_batches`."""
    return parse_batches(read_bodies(spark, raw_dir, allow_empty), fields)


def read_saved_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the header of each non-empty file, with its ``jobs`` projected to their ids.

    A large file written by :func:`write_batches` is split across tasks and may be of any size. It
    yields one row per line of postings, with the index of the line's first posting in
    ``first_pos``. Any other file is read whole and yields one row.
    """
    max_bytes = int(spark.conf.get(WHOLE_FILE_BYTES, str(_DEFAULT_WHOLE_FILE_BYTES)))
    files = spark.read.load(raw_dir, **_WHOLE_FILE_READ_OPTIONS)
    is_large = col("_metadata.file_size") > max_bytes

    def read_whole_files(selected_files: DataFrame) -> DataFrame:
        batches = parse_batches(
            _filter_top_level_files(selected_files, raw_dir), ["id"]
        ).drop("readable")
        return batches.withColumns({"jobs": _project_job_ids(), "first_pos": lit(0)})

    if files.filter(is_large).select("length").isEmpty():
        return read_whole_files(files)
    lines = spark.read.load(
        raw_dir, **{**_WHOLE_FILE_READ_OPTIONS, "format": "text", "lineSep": "\n"}
    )
    posting_lines, split_file_names = _read_by_line(lines.filter(is_large), raw_dir)
    return read_whole_files(
        files.filter(~col("_metadata.file_name").isin(split_file_names))
    ).unionByName(posting_lines)


def read_batches_including_empty(
    spark: SparkSession, raw_dir: str, fields: Iterable[str]
) -> DataFrame:
    """Like :func:`read_batches`, but include empty files at the cost of a second listing."""
    empty_files = (
        list_batch_files(spark, raw_dir)
        .filter("n_bytes = 0")
        .select("file_path", lit(""))
    )
    return parse_batches(read_bodies(spark, raw_dir).union(empty_files), fields)


def read_named_batches(file_paths: DataFrame, raw_dir: str) -> DataFrame:
    """Read and parse only the files in ``file_paths.file_path``, keeping the input partitioning."""
    return parse_batches(named_files.read_files(file_paths, raw_dir))


def stream_batches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream parsed batch files as they arrive, regardless of their modification time."""
    files = (
        file_stream(spark)
        .schema(_BINARY_FILE_SCHEMA)
        .load(raw_dir, **_WHOLE_FILE_READ_OPTIONS)
    )
    return parse_batches(_filter_top_level_files(files, raw_dir))


def write_batches(chunks: DataFrame, raw_dir: str, chunks_per_part: int = 1) -> int:
    """Write one file per (``fetched_at``, ``query``, ``piece_no``); return the number of files.

    Each file concatenates the ``jobs`` arrays of its deduplicated rows, ordered by ``chunk_no``.
    Chunks are serialised before the shuffle and sorted across the cluster in parts of
    ``chunks_per_part``, so the task that writes a file only streams out the finished parts. An
    existing file with the same name is overwritten, and other files in the folder are unchanged.
    """
    file_key = [*BATCH_KEY, "piece_no"]
    file_window = Window.partitionBy(*file_key).orderBy("part_no")
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    size = array_size("jobs")
    postings_json = btrim(to_json("jobs"), lit("[]"))
    chunk = when(
        size > 0, struct("chunk_no", size.alias("size"), postings_json.alias("text"))
    )
    part_no = floor(col("chunk_no") / chunks_per_part).alias("part_no")
    parts = chunks.groupBy(*file_key, part_no).agg(
        sort_array(collect_set(chunk)).alias("chunks")
    )
    serialised_parts = parts.select(
        *file_key,
        "part_no",
        aggregate("chunks.size", lit(0), lambda total, n: total + n).alias(
            "n_postings"
        ),
        array_join("chunks.text", ",\n").alias("postings"),
    )
    parts_with_offsets = serialised_parts.withColumns(
        {
            "total_results": F.sum("n_postings").over(full_window),
            "n_earlier": F.sum("n_postings").over(preceding_window),
            "is_first": lag("n_postings").over(file_window).isNull(),
            "is_last": lead("n_postings").over(file_window).isNull(),
        }
    )
    header = btrim(to_json(struct("query", "fetched_at", "total_results")), lit("}"))
    text = concat_ws(
        "",
        when(col("is_first"), concat(header, lit(',"jobs":[\n'))),
        when((col("n_earlier") > 0) & (col("n_postings") > 0), ",\n"),
        "postings",
        when(col("is_last"), "\n]}\n"),
    )
    file_name = batch_file_name(col("fetched_at"), col("query"), col("piece_no"))
    fragments = parts_with_offsets.withColumns(
        {"file_path": when(col("is_first"), file_name), "text": text}
    )
    return named_files.write_files(fragments, raw_dir)


def restore_folder(files: DataFrame, raw_dir: str) -> int:
    """Restore a raw folder from a table of ``file_path`` and ``body``."""
    return named_files.write_files(files.withColumnRenamed("body", "text"), raw_dir)


def _read_by_line(raw_lines: DataFrame, raw_dir: str) -> tuple[DataFrame, list[str]]:
    """Return the parsed posting lines and names of files in the :func:`write_batches` layout.

    That layout is a header, lines of complete postings with a comma after all but the last, and a
    footer.
    """
    line = col("content")
    line_kind = col("kind")
    n_postings = array_size("jobs")
    metadata_cols = {
        "file_name": col("_metadata.file_name"),
        "file_size": col("_metadata.file_size"),
        "split": col("_metadata.file_block_start"),
        "line_no": monotonically_increasing_id(),
        "n_bytes": octet_length(line) + 1,
        "kind": when(line.endswith(',"jobs":['), "head")
        .when(line == "]}", "foot")
        .when(line.endswith(","), "more")
        .otherwise("last"),
    }
    lines = _filter_top_level_files(
        raw_lines.withColumn("content", col("value")), raw_dir, **metadata_cols
    )
    postings_json = left("body", length("body") - (line_kind == "more").cast("int"))
    json_prefix = when(line_kind != "head", '{"jobs":[')
    wrapped_lines = lines.withColumn(
        "body", concat_ws("", json_prefix, postings_json, lit("]}"))
    )
    parsed = parse_batches(
        wrapped_lines, ["id"], ["file_path", *metadata_cols]
    ).withColumn("jobs", _project_job_ids())
    file_window = SlicedWindow(["file_path"], ["split", "line_no"])
    sort_key = struct("split", "line_no")
    sliced_lines = file_window.slice(parsed)

    header_cols = ["query", "fetched_at", "total_results"]
    has_expected_layout = (
        (min_by(line_kind, sort_key) == "head")
        & (max_by(line_kind, sort_key) == "foot")
        & (max_by(line_kind, when(line_kind != "foot", sort_key)) == "last")
        & (count_if(line_kind != "more") == 3)
        & (count_if((line_kind != "head") & (n_postings > 0)) == count("*") - 2)
        # Compare sizes to detect a byte order mark, which the text reader strips.
        & (F.sum("n_bytes") == F.max("file_size"))
    )
    summaries = sliced_lines.groupBy("file_path", "file_name").agg(
        *(min_by(name, sort_key).alias(name) for name in header_cols),
        when(has_expected_layout, F.sum(n_postings)).alias("n_postings"),
    )
    valid_headers = materialise(
        summaries.filter(col("n_postings") == col("total_results"))
    )
    lines_with_offsets = file_window.total_before(
        sliced_lines.filter(n_postings > 0), n_postings, "first_pos"
    )
    posting_lines = lines_with_offsets.select(
        "file_path", "jobs", col("first_pos").cast("int")
    )
    file_names = [name for (name,) in valid_headers.select("file_name").collect()]
    return (
        posting_lines.join(
            valid_headers.select("file_path", *header_cols), "file_path"
        ),
        file_names,
    )


def _project_job_ids() -> Column:
    return transform("jobs.id", lambda job_id: struct(job_id.alias("id")))


def _extract_single_value(parsed: Column) -> Column:
    values = parsed["values"]
    is_valid = (
        parsed["complaint"].isNull()
        & (F.size(values) == 2)
        & get(values, 1)[_END_MARKER]
    )
    return when(is_valid, values[0].dropFields(_END_MARKER))


def _filter_top_level_files(
    files: DataFrame, raw_dir: str, **extra_cols: Column
) -> DataFrame:
    """Select ``file_path``, ``body`` and ``extra_cols`` for the top-level files of a scan.

    Files in sub-folders are pruned before they are opened.
    """
    folder_uri = lit(storage.qualify_path(files.sparkSession, raw_dir))
    separator = lit("/+")
    is_top_level = (
        regexp_count("_metadata.file_path", separator)
        <= regexp_count(folder_uri, separator) + 1
    )
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    columns = {
        "file_path": file_name,
        "body": col("content").cast("string"),
        **extra_cols,
    }
    return files.filter(is_top_level).select(
        [value.alias(key) for key, value in columns.items()]
    )
