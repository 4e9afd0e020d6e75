"""Helpers for running vectorized code in Spark tasks, using small text batches to bound memory usage."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aftercare.llm.arrays import lengths_to_offsets, portions
from aftercare.sources import files
from aftercare.sources.workspace import new_scratch_path

BATCH_BYTES = 1 << 20
ROW_BYTES = 64

Columns = Mapping[str, object]


def _source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


@cache
def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per session."""
    package = __name__.partition(".")[0]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, source in _source_files(resources.files(package), package):
            zip_file.writestr(name, source)
    path = f"{new_scratch_path(spark, package)}.zip"
    files.create_file(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``batch_bytes`` bytes of text. An oversized text gets its own slice."""
    for start, end in portions(
        lengths_to_offsets(pc.binary_length(texts).to_numpy() + ROW_BYTES), batch_bytes
    ):
        yield slice(start, end)


def map_text_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Map ``batch_fn`` over size-limited batches of ``df``. The ``text`` column must not contain nulls."""
    ship_package(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                yield pa.RecordBatch.from_pydict(batch_fn(batch[batch_slice]), schema)

    return df.mapInArrow(process_batches, ddl)


def with_text_columns(
    df: DataFrame,
    batch_fn: Callable[[pa.Array], Columns],
    ddl: str,
    text_col: Column | None = None,
) -> DataFrame:
    """Add the columns that ``batch_fn`` computes from the text, replacing any with the same names.

    Only the text is serialized to the Python workers, and no shuffle is required.
    """
    ship_package(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_texts(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(batch_fn(texts[batch_slice]), schema)
            for batch_slice in iter_batch_slices(texts)
        ]
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in filters.
    text_udf = F.arrow_udf(process_texts, StructType.fromDDL(ddl)).asNondeterministic()
    result_col = f"result_{uuid.uuid4().hex}"
    result_df = df.withColumn(
        result_col, text_udf(sanitize_text() if text_col is None else text_col)
    )
    return result_df.drop(*schema.names).select("*", f"{result_col}.*").drop(result_col)


@contextmanager
def create_shared_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed task never publishes a partial file."""
    fs, folder = FileSystem.from_uri(folder_uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, f"{folder}/{name}")
