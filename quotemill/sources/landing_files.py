"""Read and write a collection run's landing folder: the asset CSV, the quote CSV and the JSON manifest."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.runtime import checkpoint, run_with_observation
from quotemill.schemas import COLLECTION_RUNS_SCHEMA, INT, LONG, TEXT, schema
from quotemill.sources import files
from quotemill.sources.landing_lines import (
    PROVENANCE_SCHEMA,
    LandingFile,
    read_headers,
    read_lines,
    scan_files,
)
from quotemill.sources.tables import create_empty_dataframe

MANIFEST_FILE = "metadata.json"
MANIFEST_SCHEMA = schema(
    run_id=LONG,
    collection_date=TEXT,
    cryptos_count=LONG,
    days_of_history=INT,
    data_points=LONG,
    cryptos=COLLECTION_RUNS_SCHEMA["cryptos"].dataType,
)

# RFC 4180 in UTF-8: quotes are doubled, backslashes and surrounding whitespace are preserved, nulls are empty fields.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}


class MalformedFileError(ValueError):
    """Raised when a landing file is missing a required column or contains a malformed record."""


@dataclass(frozen=True)
class LandingFolder:
    """Reads and writes the landing files under `folder`, each a single file or a folder of part files.

    Large files are split across tasks. With `one_line_records`, a line break inside a field is an error.
    """

    spark: SparkSession
    folder: str
    one_line_records: bool = False

    def write(self, spec: LandingFile, df: DataFrame) -> None:
        """Overwrite the landing file with the schema columns and any provenance columns of `df`.

        An empty DataFrame produces no CSV. All values round-trip through `read`, except that empty strings are
        written the same way as nulls.
        """
        df = df.select(
            *spec.schema.names,
            *(name for name in PROVENANCE_SCHEMA.names if name in df.columns),
        )
        # For empty input, an unpartitioned write still produces a header, whereas a partitioned write produces no CSV.
        writer = (
            df.write.partitionBy(spec.schema.names[0]) if df.isEmpty() else df.write
        )
        writer.options(
            **_CSV_OPTIONS,
            emptyValue="",
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            partitionOverwriteMode="static",
        ).csv(self._path(spec.name), mode="overwrite")

    def read(self, spec: LandingFile) -> DataFrame:
        """Read typed rows, matching columns by header name, with their arrival order in `seq`.

        Arrival order uses the file's `seq` column, falling back to fetch order and then line order.
        Records are parsed by `read_lines`, and the first malformed one raises `MalformedFileError`. All fields
        are parsed eagerly, so a bad line cannot fail a downstream job partway through.
        """
        path = self._path(spec.name)
        if not files.exists(self.spark, path):
            raise FileNotFoundError(path)
        if not files.list_names(self.spark, path):
            return create_empty_dataframe(self.spark, schema(spec.schema, seq=LONG))

        lines = scan_files(self.spark, path)
        names = [*spec.schema.names, *PROVENANCE_SCHEMA.names]
        in_all_headers = {
            name: F.bool_and(F.array_contains("names", name).eqNullSafe(True))
            for name in names
        }
        in_any_header = {
            f"some_{name}": F.bool_or(F.col("provenance")[name] > 0)
            for name in PROVENANCE_SCHEMA.names
        }
        headers, present = run_with_observation(
            read_headers(lines, spec), checkpoint, **in_all_headers, **in_any_header
        )
        if missing := [name for name in spec.schema.names if not present[name]]:
            raise MalformedFileError(f"{path} lacks the columns {', '.join(missing)}")

        provenance = (
            f"arrival.{name}"
            for name in PROVENANCE_SCHEMA.names
            if present[name] and name != "seq"
        )
        columns = [
            *spec.schema.names,
            *provenance,
            F.col("arrival.seq" if present["seq"] else "arrival").alias("seq"),
        ]
        is_invalid_multiline = F.lit(self.one_line_records) & F.col("line").rlike(
            "[\r\n]"
        )
        error = F.coalesce("problem", F.when(is_invalid_multiline, "several lines"))
        error_message = F.when(
            error.isNotNull(),
            F.format_string("line %d (%s): %.80s", "line_id", error, "line"),
        )
        df, observed = run_with_observation(
            read_lines(
                lines,
                spec,
                headers,
                [name for name in PROVENANCE_SCHEMA.names if present[f"some_{name}"]],
            ),
            lambda df: checkpoint(df.select(columns)),
            complaint=F.min_by(
                error_message, F.when(error.isNotNull(), F.col("line_id"))
            ),
        )
        if observed["complaint"]:
            raise MalformedFileError(
                f"{path} cannot be read at {observed['complaint']}"
            )
        return df

    def write_manifests(self, manifests: DataFrame) -> None:
        manifests.select(*MANIFEST_SCHEMA.names).write.json(
            self._path(MANIFEST_FILE), mode="overwrite"
        )

    def read_manifests(self) -> DataFrame:
        return self.spark.read.json(
            self._path(MANIFEST_FILE), schema=MANIFEST_SCHEMA, mode="FAILFAST"
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"
