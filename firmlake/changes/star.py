"""Star schema of partnerships across releases, with one fact per release, company and partner."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from firmlake.concurrency import run_concurrently
from firmlake.operators.ordering import assign_sequential_ids
from firmlake.operators.skew import (
    balanced_join,
    equi_join,
    estimate_counts,
    find_hot_keys,
    get_hot_key_threshold,
)
from firmlake.plans.warehouse import Warehouse
from firmlake.registry import PARTNER_KEY, PARTNERSHIP_KEY
from firmlake.scratch import save
from firmlake.sources.tables import Table

_DIMENSIONS = {
    "release": "release_sk int, release string",
    "company": "company_sk bigint, cnpj string, razao_social string, last_registered_in int",
    "partner": "partner_sk bigint, nome_socio string, documento_socio string",
}


@dataclass(frozen=True)
class StarSchema:
    """The dimension and fact tables under ``star/`` in a warehouse.

    The dimensions assign stable, gapless surrogate keys starting at 1 to releases, companies and partners (identified
    by name and nullable document). Each release has a fact table, which references dimensions by surrogate key only,
    and a table of partner rows rejected for a null company key or partner name.
    """

    warehouse: Warehouse

    def load(self, release: str, companies: DataFrame, partners: DataFrame) -> None:
        """Load a release. Releases are ordered by when they were first loaded.

        Loading any release is idempotent, so a failed load can be safely retried. Facts are written after the
        dimensions to preserve referential integrity.
        """
        release_sk = self._number_release(release)
        is_complete = F.isnotnull("cnpj") & F.isnotnull("nome_socio")
        # Count incomplete rows too: their non-null company key or partner name still belongs in a dimension.
        partnership_counts = save(_count_rows(partners, *PARTNERSHIP_KEY))
        *hot_keys, _ = run_concurrently(
            self.warehouse.spark,
            lambda: self._load_companies(
                release_sk, companies, partnership_counts.frame
            ),
            lambda: self._load_partners(partnership_counts.frame),
            lambda: self.rejected(release_sk).replace(partners.where(~is_complete)),
        )
        facts = self._with_members(
            partnership_counts.frame.where(is_complete),
            (["cnpj"], PARTNER_KEY),
            hot_keys,
        )
        self.facts(release_sk).replace(
            facts.select(
                F.lit(release_sk).alias("release_sk"),
                "company_sk",
                "partner_sk",
                "n_rows",
            )
        )
        partnership_counts.discard()

    def report(self) -> DataFrame:
        """Return the facts of all fully loaded releases, joined to their dimensions.

        A company is ``registered`` if any release has a company row for it. The latest such release supplies its name.
        """
        fact_tables = [
            (row.release, self.facts(row.release_sk))
            for row in self.dimension("release").collect()
        ]
        fact_dfs = [
            table.read().withColumn("release", F.lit(release))
            for release, table in fact_tables
            if table.exists()
        ]
        if not fact_dfs:
            raise FileNotFoundError(
                f"No release has been loaded into {self.warehouse.path('star')}"
            )
        facts = reduce(DataFrame.unionByName, fact_dfs)
        joined = self._with_members(
            facts, (["company_sk"], ["partner_sk"]), _find_hot_dimension_keys(facts)
        )
        is_registered = F.isnotnull("last_registered_in").alias("registered")
        fact_cols = ("company_sk", "partner_sk", "n_rows")
        return joined.select(
            "release", *PARTNERSHIP_KEY, *fact_cols, is_registered, "razao_social"
        )

    def dimension(self, name: str) -> DataFrame:
        """Read the ``release``, ``company`` or ``partner`` dimension, which is empty before the first load."""
        table = self._table(name)
        return (
            table.read()
            if table.exists()
            else self.warehouse.spark.createDataFrame([], _DIMENSIONS[name]).limit(0)
        )

    def facts(self, release_sk: int) -> Table:
        """Return a release's fact table, which holds each partnership with its source row count."""
        return self.warehouse.table(f"star/fact_partnership/{release_sk}")

    def rejected(self, release_sk: int) -> Table:
        """Return a release's table of partner rows rejected for a null company key or partner name."""
        return self.warehouse.table(f"star/rejected_partners/{release_sk}")

    def _table(self, dimension: str) -> Table:
        return self.warehouse.table(f"star/dim_{dimension}")

    def _number_release(self, release: str) -> int:
        existing = self.dimension("release")
        release_sks = {row.release: row.release_sk for row in existing.collect()}
        if release not in release_sks:
            release_sks[release] = len(release_sks) + 1
            new_row = self.warehouse.spark.range(0, 1, numPartitions=1).select(
                F.lit(release_sks[release]), F.lit(release)
            )
            self._table("release").replace(existing.union(new_row))
        return release_sks[release]

    def _load_companies(
        self, release_sk: int, companies: DataFrame, partners: DataFrame
    ) -> list[int]:
        """Upsert the company dimension, using each key's minimum name from its latest release, and return hot keys."""
        combined = companies.select(
            "cnpj",
            F.col("razao_social").alias("name"),
            F.lit(release_sk).alias("listed_in"),
        )
        combined = combined.unionByName(
            _count_rows(partners, "cnpj"), allowMissingColumns=True
        )
        incoming = combined.dropna(subset="cnpj").groupBy("cnpj")
        incoming = incoming.agg(
            F.min("name").alias("name"),
            F.max("listed_in").alias("listed_in"),
            F.max("n_rows").alias("n_rows"),
        )

        latest_release = F.greatest("listed_in", "last_registered_in")
        latest_name = F.when(
            F.col("listed_in") == latest_release, F.col("name")
        ).otherwise(F.col("razao_social"))
        merged = self.dimension("company").join(incoming, "cnpj", "full")
        merged = merged.select(
            "company_sk",
            "cnpj",
            latest_name.alias("razao_social"),
            latest_release.alias("last_registered_in"),
            "n_rows",
        )
        staged = save(merged, n_known=F.count("company_sk"))
        hot_keys = find_hot_keys(staged, ["cnpj"], counted_in="n_rows")
        existing = staged.frame.where(F.isnotnull("company_sk"))
        new_rows = staged.frame.where(F.isnull("company_sk"))
        inserts = assign_sequential_ids(
            new_rows, ["cnpj"], "company_sk", staged.metrics["n_known"]
        )
        self._table("company").replace(existing.unionByName(inserts).drop("n_rows"))
        staged.discard()
        return hot_keys

    def _load_partners(self, partners: DataFrame) -> list[int]:
        """Insert new partners into the partner dimension and return hot keys."""
        existing = self.dimension("partner")
        incoming = _count_rows(partners.dropna(subset="nome_socio"), *PARTNER_KEY)
        # Use a struct join key so name and document match null-safely and are shuffled only once.
        join_key = F.struct(*PARTNER_KEY).alias("partner")
        join_inputs = incoming.select(join_key, "n_rows"), existing.select(
            join_key, "partner_sk"
        )
        merged = equi_join(*join_inputs, ["partner"], "full", null_safe=False).select(
            "partner.*", "partner_sk", "n_rows"
        )

        observation = Observation()
        is_new = F.isnull("partner_sk")
        merged = merged.observe(observation, F.count("partner_sk").alias("n_known"))
        new_or_hot = save(
            merged.where(
                is_new
                | (F.col("n_rows") >= get_hot_key_threshold(self.warehouse.spark))
            )
        )
        hot_keys = find_hot_keys(new_or_hot, PARTNER_KEY, counted_in="n_rows")
        new_rows = new_or_hot.frame.where(is_new).select(*PARTNER_KEY)
        inserts = assign_sequential_ids(
            new_rows, PARTNER_KEY, "partner_sk", observation.get["n_known"]
        )
        self._table("partner").replace(existing.unionByName(inserts))
        new_or_hot.discard()
        return hot_keys

    def _with_members(
        self,
        df: DataFrame,
        join_keys: Sequence[Sequence[str]],
        hot: Sequence[list[int]],
    ) -> DataFrame:
        """Join ``df`` to the company and partner dimensions, using each dimension's join key and hot keys."""
        for name, key, hot_keys in zip(
            ("company", "partner"), join_keys, hot, strict=True
        ):
            df = balanced_join(
                df,
                self.dimension(name),
                key,
                null_safe="documento_socio" in key,
                hot=hot_keys,
            )
        return df


def _count_rows(df: DataFrame, *key: str) -> DataFrame:
    return df.groupBy(*key).agg(F.count("*").alias("n_rows"))


def _find_hot_dimension_keys(facts: DataFrame) -> list[list[int]]:
    """Find the hot company and partner keys in a single scan of the stored facts."""
    sk_cols = ("company_sk", "partner_sk")
    counts = estimate_counts(facts, sk_cols, "n_facts")
    hot_keys = [
        find_hot_keys(
            counts.frame.dropna(subset=sk_col), [sk_col], counted_in="n_facts"
        )
        for sk_col in sk_cols
    ]
    counts.discard()
    return hot_keys
