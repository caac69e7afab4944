"""Exact and near-duplicate line removal across a corpus.

1. Compute a MinHash signature over each distinct line's character shingles, and hash each band to an LSH bucket.
2. Choose the most frequent line in each bucket, most likely the original, as its leader. Compare every member with
   the leader using their full shingle sets.
3. Members that match the leader are connected through it and need no pairwise comparison. Compare the other members
   (outliers) with the rest of their bucket, in tiles. A near-duplicate cluster therefore costs little more than one
   comparison per line, and the connected components are the same as with an all-pairs comparison.
4. Merge the verified links into connected components with union-find, and keep the first line of each.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.corpus import document_key
from firmlake.llm.line_signatures import (
    LineSimilarityConfig,
    shingle_hashes,
    with_buckets,
)
from firmlake.llm.staging import setting, materialize
from firmlake.llm.union_find import find_roots
from firmlake.operators.skew import (
    balanced_join,
    get_shuffle_parallelism,
    with_group_aggregates,
)
from firmlake.scratch import MaterializedFrame

# Each line is identified by two independent 64-bit hashes.
_LINE_HASH_COLUMNS = ["high", "low"]
_PADDING = " \t\x0b\x0c\r"
_SIGNATURE_PARTITION_BYTES = 3 << 20
_SIGNATURE_SPLITS = 6
_BAND_BITS = 6
# Sentinel value. A shingle hash is no more likely to collide with it than with any other given shingle hash.
_DIVIDER = 1 << 62


def remove_repeated_lines(
    docs: DataFrame, config: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Keep only the first line in each connected component of similar lines, ordered by ``doc_id``, then position.

    Returns one row per input row with ``doc_id``, the deduplicated ``text``, ``n_lines``, ``n_removed`` and
    ``removed_lines`` (zero-based line numbers). Other input columns are ignored.

    Lines are split on line feeds and trimmed before comparison. Lines shorter than a shingle only match exactly.
    Blank lines are always kept. Null text stays null and has no lines. Null ids sort last.
    Rows with the same id and text are treated as one document and get the same result.
    """
    # Intermediate data is mostly hashes, for which Parquet would build dictionaries only to discard them.
    with setting(docs.sparkSession, "parquet.enable.dictionary", "false"):
        removals = _find_lines_to_remove(_explode_lines(docs), config)
    return _apply_line_removals(docs, removals)


def _find_lines_to_remove(
    lines: DataFrame, config: LineSimilarityConfig
) -> MaterializedFrame:
    nodes = _compute_line_signatures(lines, config)
    members = _build_candidate_groups(nodes)
    candidate_lines = _filter_candidate_lines(nodes, members)
    nodes.discard()

    # Rescan the lines to get the positions of potential duplicates and the text of near-duplicate candidates.
    occurrences = balanced_join(lines, candidate_lines, _LINE_HASH_COLUMNS)
    member_text = F.when(F.col("is_member"), F.col("line")).alias("line")
    occurrences = materialize(
        occurrences.select(
            "node", F.struct("document", "line_no").alias("place"), member_text
        )
    )
    texts = materialize(occurrences.frame.select("node", "line").dropna().distinct())
    roots = materialize(find_roots(_find_verified_links(members, texts, config)))
    return materialize(_collect_duplicate_lines(occurrences, roots))


def _explode_lines(docs: DataFrame) -> DataFrame:
    # Compute the key in a separate select. Alongside posexplode, it would rehash the full text for every line.
    keyed_docs = docs.select(document_key(), "text")
    lines = keyed_docs.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    non_blank_lines = lines.withColumn("line", _trim_line(F.col("line"))).where(
        F.col("line") != ""
    )
    return non_blank_lines.withColumns(
        {
            name: F.xxhash64(F.lit(seed), "line")
            for seed, name in enumerate(_LINE_HASH_COLUMNS)
        }
    )


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace. ``trim`` copies the line and ``btrim`` decodes it, so each runs only if needed."""

    def is_padded(text: Column) -> Column:
        return reduce(
            operator.or_,
            (text.startswith(char) | text.endswith(char) for char in _PADDING),
        )

    trimmed = F.trim(line)
    return (
        F.when(~is_padded(line), line)
        .when(~is_padded(trimmed), trimmed)
        .otherwise(F.btrim(line, F.lit(_PADDING)))
    )


def _compute_line_signatures(
    lines: DataFrame, config: LineSimilarityConfig
) -> MaterializedFrame:
    """Compute the LSH ``buckets`` and a ``node`` id for each distinct line. More frequent lines get smaller ids."""
    distinct_lines = lines.groupBy(*_LINE_HASH_COLUMNS).agg(
        F.first("line").alias("line"), F.floor(F.log2(F.count("*"))).alias("weight")
    )
    node_id = (F.monotonically_increasing_id() - F.shiftleft("weight", 56)).alias(
        "node"
    )
    # MinHash aggregation does a group lookup per shingle. Spark's fast hash map has one memory page, so only small
    # partitions fit. Coalesce several per task, since a task and a file for each would be costly to write and read back.
    spark = lines.sparkSession
    coalesce_conf_prefix = "spark.sql.adaptive.coalescePartitions"
    bucketed_lines = with_buckets(distinct_lines, config).coalesce(
        get_shuffle_parallelism(spark)
    )
    nodes = bucketed_lines.select(
        *_LINE_HASH_COLUMNS,
        node_id,
        (F.col("weight") > 0).alias("has_copies"),
        "buckets",
    )
    with (
        setting(spark, "spark.sql.codegen.aggregate.fastHashMap.capacityBit", "18"),
        setting(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            str(_SIGNATURE_PARTITION_BYTES),
        ),
        setting(
            spark,
            f"{coalesce_conf_prefix}.initialPartitionNum",
            str(_SIGNATURE_SPLITS * get_shuffle_parallelism(spark)),
        ),
    ):
        return materialize(nodes)


def _build_candidate_groups(nodes: MaterializedFrame) -> MaterializedFrame:
    """Pair each ``node`` with the ``leader`` of each of its buckets, with a ``band_mask`` of those buckets per pair."""
    bucket_entries = nodes.frame.select(
        "node", F.posexplode("buckets").alias("band", "bucket")
    ).dropna(subset="bucket")
    # This DataFrame has the most rows in the job, so pack the band into the bucket's low bits to shrink the shuffle.
    bucket_entries = bucket_entries.select(
        "node",
        F.shiftleft("bucket", _BAND_BITS).bitwiseOR(F.col("band")).alias("bucket"),
    )
    members = with_group_aggregates(
        bucket_entries, ["bucket"], leader=F.min("node")
    ).where(F.col("leader") != F.col("node"))
    members = members.withColumn(
        "band", F.pmod("bucket", F.lit(1 << _BAND_BITS)).cast("int")
    )
    return materialize(
        members.groupBy("leader", "node").agg(
            F.bit_or(F.expr("shiftleft(1L, band)")).alias("band_mask")
        )
    )


def _filter_candidate_lines(
    nodes: MaterializedFrame, members: MaterializedFrame
) -> MaterializedFrame:
    """Return the lines that have exact duplicates or near-duplicate candidates. Other lines are never removed."""
    member_nodes = materialize(
        members.frame.select(
            F.explode(F.array("node", "leader")).alias("node")
        ).distinct()
    )
    member_flags = member_nodes.select("node", F.lit(True).alias("is_member"))
    flagged_nodes = balanced_join(
        nodes.frame.drop("buckets"), member_flags, "node", "left", hot=()
    )
    return materialize(
        flagged_nodes.where(F.col("is_member") | F.col("has_copies")).drop("has_copies")
    )


def _find_verified_links(
    members: MaterializedFrame, texts: MaterializedFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Return verified links (``a``, ``b``) with the same connected components as all similar pairs within buckets."""
    leaders = texts.frame.toDF("leader", "leader_line")
    pairs = balanced_join(members, leaders, "leader").repartition(
        get_shuffle_parallelism(leaders.sparkSession), "node"
    )
    shingle_cols = {
        "own": shingle_hashes("line", config),
        "theirs": shingle_hashes("leader_line", config),
    }
    # array_union keeps first-occurrence order, so one hash set gives the line's set size and the leader-only shingles.
    union = F.array_union(F.array_append("own", F.lit(_DIVIDER)), "theirs")
    set_cols = {"added": F.array_except("own", "theirs"), "union": union}
    diffs = (
        pairs.join(texts.frame, "node").withColumns(shingle_cols).withColumns(set_cols)
    )
    diffs = diffs.withColumn(
        "size", F.array_position("union", _DIVIDER).cast("int") - 1
    )
    diffs = diffs.withColumn(
        "lost", F.slice("union", F.col("size") + 2, F.size("union"))
    )

    # Two members differ where exactly one of them differs from the leader, so these short diffs replace the full sets.
    symmetric_diff = F.concat("added", "lost").alias("changes")
    is_match = (F.col("size") - F.size("added")) / (
        F.col("size") + F.size("lost")
    ) >= config.threshold
    comparisons = materialize(
        diffs.select(
            "leader",
            "node",
            "band_mask",
            "size",
            symmetric_diff,
            is_match.alias("matches"),
        )
    )

    leader_links = comparisons.frame.where("matches").select(
        F.col("leader").alias("a"), F.col("node").alias("b")
    )
    return leader_links.unionByName(_find_outlier_links(comparisons, config))


def _find_outlier_links(
    comparisons: MaterializedFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Find links between members that do not match their leader and the other members of their buckets."""
    group_stats = comparisons.frame.groupBy("leader").agg(
        F.count("*").alias("n"), F.bool_and("matches").alias("settled")
    )
    groups_with_outliers = group_stats.where(~F.col("settled") & (F.col("n") > 1))
    strip_counts = materialize(
        groups_with_outliers.select(
            "leader", F.ceil(F.col("n") / config.strip_lines).alias("n_strips")
        )
    )
    # A line's proxy is the smallest leader it matches. Lines with the same proxy are already connected.
    proxies = (
        comparisons.frame.where("matches")
        .groupBy("node")
        .agg(F.min("leader").alias("proxy"))
    )
    members = balanced_join(comparisons, strip_counts, "leader").join(
        proxies, "node", "left"
    )

    member = F.struct(
        "node",
        F.coalesce("proxy", "node").alias("proxy"),
        "band_mask",
        "size",
        "changes",
        "matches",
    )
    strip = F.pmod(F.xxhash64("node"), F.col("n_strips"))
    paired_strip = F.explode(F.sequence(F.lit(0), F.col("n_strips") - 1))
    outliers = members.where(~F.col("matches")).select(
        "leader", strip.alias("x"), paired_strip.alias("y"), member.alias("a")
    )
    candidates = members.select(
        "leader", paired_strip.alias("x"), strip.alias("y"), member.alias("b")
    )
    tile_keys = ["leader", "x", "y"]
    n_partitions = get_shuffle_parallelism(members.sparkSession)
    pairs = outliers.repartition(n_partitions, *tile_keys).join(
        candidates.repartition(n_partitions, *tile_keys), tile_keys
    )

    a, b = F.col("a"), F.col("b")
    needs_comparison = (
        (a.proxy != b.proxy)
        & (b.matches | (a.node < b.node))
        & (a.band_mask.bitwiseAND(b.band_mask) != 0)
    )
    n_changes_a = F.size(a.changes)
    n_changes_b = F.size(b.changes)
    max_diff = _max_symmetric_difference(a.size + b.size, config)
    passes_size_filter = F.abs(n_changes_a - n_changes_b) <= max_diff
    is_match = (
        n_changes_a + n_changes_b - 2 * F.size(F.array_intersect(a.changes, b.changes))
        <= max_diff
    )
    return pairs.where(needs_comparison & passes_size_filter & is_match).select(
        a.proxy.alias("a"), b.proxy.alias("b")
    )


def _max_symmetric_difference(
    total_size: Column, config: LineSimilarityConfig
) -> Column:
    """Return the largest symmetric difference at which two sets meet the Jaccard threshold, given their total size.

    The direct Jaccard formula references the difference twice, and Spark would evaluate it twice in a join condition.
    """
    rounded = F.floor(
        total_size * ((1 - config.threshold) / (1 + config.threshold)) + 0.5
    )
    return F.when(
        (total_size - rounded) / (total_size + rounded) >= config.threshold, rounded
    ).otherwise(rounded - 1)


def _collect_duplicate_lines(
    occurrences: MaterializedFrame, roots: MaterializedFrame
) -> DataFrame:
    """Collect ``removed_lines`` per ``document``: the line numbers of all but each component's first occurrence."""
    labeled_lines = balanced_join(occurrences, roots, "node", "left").select(
        F.coalesce("root", "node").alias("root"), "place"
    )
    first_occurrences = materialize(
        labeled_lines.groupBy("root").agg(F.min("place").alias("first"))
    )
    duplicates = (
        balanced_join(labeled_lines, first_occurrences, "root")
        .where(F.col("place") != F.col("first"))
        .select("place.*")
    )
    return duplicates.groupBy("document").agg(
        F.sort_array(F.collect_set("line_no")).alias("removed_lines")
    )


def _apply_line_removals(docs: DataFrame, removals: MaterializedFrame) -> DataFrame:
    docs_with_removals = balanced_join(
        docs.select(document_key(), "text"), removals, "document", "left"
    )
    docs_with_lines = docs_with_removals.withColumn("lines", F.split("text", "\n"))
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    deduplicated_text = F.array_join(
        F.transform(kept_indices, lambda i: F.col("lines")[i]), "\n"
    )
    removed_indices = F.coalesce("removed_lines", F.array().cast("array<int>"))
    return docs_with_lines.select(
        "document.doc_id",
        F.coalesce(deduplicated_text, "text").alias("text"),
        F.when(F.col("text").isNull(), 0)
        .otherwise(F.size("lines"))
        .cast("long")
        .alias("n_lines"),
        F.size(removed_indices).cast("long").alias("n_removed"),
        removed_indices.alias("removed_lines"),
    )
