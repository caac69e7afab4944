"""Read registry extracts, each stored as ``NAME.parquet`` in one folder. They are the input to every built-in job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.conversions import lenient_int
from firmlake.operators.relational import apply_layout
from firmlake.registry import COMPANIES, PARTNERS, Dataset
from firmlake.scratch import scratch_path
from firmlake.sources.landing import restore_binary_files, restore_text_files

SCHEMAS = {
    "raw_companies": COMPANIES.raw_schema,
    "raw_partners": PARTNERS.raw_schema,
    "prior_companies": COMPANIES.raw_schema,
    "prior_partners": PARTNERS.raw_schema,
    "company_changes": COMPANIES.feed_schema,
    "partner_changes": PARTNERS.feed_schema,
    "landed_archives": "archive_name string, file_bytes binary",
    "landed_lines": "file_name string, line_no bigint, line_text string",
    "registry_codes": "code_list string, code string, description string",
}

_CURRENT_RELEASE_TABLES = {COMPANIES: "raw_companies", PARTNERS: "raw_partners"}
_PRIOR_RELEASE_TABLES = {COMPANIES: "prior_companies", PARTNERS: "prior_partners"}
_FEED_TABLES = {COMPANIES: "company_changes", PARTNERS: "partner_changes"}


@dataclass(frozen=True)
class Extracts:
    """Reader for the tables in an extracts folder.

    - ``raw_companies``, ``raw_partners``: the current release, as positional string columns.
    - ``prior_companies``, ``prior_partners``: a prior release with the same schema.
    - ``company_changes``, ``partner_changes``: the change feeds since the current release, in arrival order.
    - ``landed_archives``, ``landed_lines``: downloaded archives and the lines of the extracted files.
    - ``registry_codes``: lookup table of legal forms, roles and countries.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def bronze(self, dataset: Dataset) -> DataFrame:
        """Read the current release with an inferred schema, so that a missing column is detected on load."""
        return self.spark.read.parquet(self._path(_CURRENT_RELEASE_TABLES[dataset]))

    def prior_bronze(self, dataset: Dataset) -> DataFrame:
        """Read the prior release as positional string columns."""
        return self.table(_PRIOR_RELEASE_TABLES[dataset])

    def feed(self, dataset: Dataset) -> DataFrame:
        """Read the changes since the current release, with the payload as positional string columns."""
        return self.table(_FEED_TABLES[dataset])

    def companies(self) -> DataFrame:
        """Read the current companies with all columns named and typed."""
        return apply_layout(self.table("raw_companies"), COMPANIES.full_layout)

    def partners(self) -> DataFrame:
        """Read the current partners with all columns named and typed."""
        return apply_layout(self.table("raw_partners"), PARTNERS.full_layout)

    def prior_companies(self) -> DataFrame:
        """Read the prior release's companies with all columns named and typed."""
        return apply_layout(self.prior_bronze(COMPANIES), COMPANIES.full_layout)

    def prior_partners(self) -> DataFrame:
        """Read the prior release's partners with all columns named and typed."""
        return apply_layout(self.prior_bronze(PARTNERS), PARTNERS.full_layout)

    def codes(self) -> DataFrame:
        """Return one row per ``code_list`` and valid integer ``code``, keeping the minimum description."""
        entries = (
            self.table("registry_codes")
            .withColumn("code", lenient_int(F.col("code")))
            .dropna(subset="code")
        )
        return entries.groupBy("code_list", "code").agg(
            F.min("description").alias("description")
        )

    def landed_archives(self) -> str:
        """Restore the downloaded archives to a new landing folder and return its path."""
        return restore_binary_files(
            self.table("landed_archives"), scratch_path(self.spark, "archives")
        )

    def landed_text_files(self) -> str:
        """Restore the extracted files to a new landing folder and return its path."""
        return restore_text_files(
            self.table("landed_lines"), scratch_path(self.spark, "text-files")
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
