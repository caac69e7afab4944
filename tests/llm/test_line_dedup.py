import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from firmlake import scratch
from firmlake.llm import jobs
from firmlake.llm.line_dedup import (
    _explode_lines,
    _max_symmetric_difference,
    _compute_line_signatures,
    remove_repeated_lines,
)
from firmlake.llm.line_signatures import LineSimilarityConfig, with_buckets
from firmlake.llm.union_find import find_roots
from firmlake.operators.skew import get_shuffle_parallelism
from tests.llm.support import (
    connected_component_labels,
    documents,
    replace_random_words,
    random_words,
    read_rows,
)
from tests.support import row_multiset, get_physical_plan, settings


def shingles(line):
    return {line[start : start + 7] for start in range(max(1, len(line) - 6))}


def similarity(a, b):
    return len(a & b) / len(a | b)


def brute_force(rows):
    """Return the expected (id, remaining text, line count, removed line count) rows. Assumes one text per id."""
    lines_by_doc = {
        doc_id: [] if text is None else text.split("\n") for doc_id, text in rows
    }
    distinct_lines = sorted(
        {
            line.strip(" \t\x0b\x0c\r")
            for lines in lines_by_doc.values()
            for line in lines
        }
        - {""}
    )
    sets = list(map(shingles, distinct_lines))
    candidates = (
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if 0.8 <= len(sets[a]) / len(sets[b]) <= 1.25
    )
    labels = connected_component_labels(
        len(sets),
        ((a, b) for a, b in candidates if similarity(sets[a], sets[b]) >= 0.8),
    )
    component_by_line = dict(zip(distinct_lines, labels, strict=True))
    seen = set()
    results = {}
    for doc_id in sorted(
        lines_by_doc, key=lambda doc_id: (doc_id is None, doc_id or 0)
    ):
        kept_lines, lines = [], lines_by_doc[doc_id]
        for line in lines:
            component = component_by_line.get(line.strip(" \t\x0b\x0c\r"))
            if component is None or component not in seen:
                kept_lines.append(line)
            seen.add(component)
        results[doc_id] = (
            doc_id,
            "\n".join(kept_lines) if lines else None,
            len(lines),
            len(lines) - len(kept_lines),
        )
    return Counter(results[doc_id] for doc_id, _ in rows)


def run_line_dedup(spark, rows, config=LineSimilarityConfig()):
    return row_multiset(
        remove_repeated_lines(documents(spark, rows), config).drop("removed_lines")
    )


@pytest.fixture(params=[False, True], ids=["arrow", "builtin"])
def any_rule(request):
    return LineSimilarityConfig(builtin_only=request.param)


def test_builtin_signatures_need_no_python_udf_or_extra_shuffle(spark):
    lines = spark.range(9).selectExpr("id", "string(id) AS line").repartition("id")
    plan = get_physical_plan(
        with_buckets(lines, LineSimilarityConfig(builtin_only=True))
    )
    assert "Python" not in plan and plan.count("Exchange") == 1


def test_signatures_avoid_codegen_fallback(spark):
    lines = spark.range(9).selectExpr("id", "string(id) AS line").repartition("id")
    assert "lambdafunction" not in get_physical_plan(
        with_buckets(lines, LineSimilarityConfig())
    )


def test_small_signature_partitions_are_coalesced_with_unique_node_ids(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "string(id) AS text")
    conf_prefix = "spark.sql.adaptive.coalescePartitions"
    with settings(
        spark,
        {
            f"{conf_prefix}.minPartitionSize": "1",
            f"{conf_prefix}.minPartitionNum": "1000",
        },
    ):
        nodes = _compute_line_signatures(
            _explode_lines(docs), LineSimilarityConfig()
        ).frame
    assert len(nodes.inputFiles()) <= get_shuffle_parallelism(spark)
    assert nodes.select("node").distinct().count() == 2000


def test_identical_shingle_sets_get_same_buckets_regardless_of_frequency(spark):
    units = ["-", "ab", "a\rb\u2028.", "🙂你好", "again and again "]
    rows = [
        (unit, n, (unit * n)[:n]) for unit in units for n in (40, 71, 135, 136, 3000)
    ]
    buckets_df = with_buckets(
        spark.createDataFrame(rows, "unit string, n int, line string"),
        LineSimilarityConfig(),
    )
    assert len({(row.unit, tuple(row.buckets)) for row in buckets_df.collect()}) == len(
        units
    )


def test_outlier_pair_intersection_is_computed_once(spark, monkeypatch):
    original_write, plans = scratch.write_measured, []

    def capture_plan(df, path, **metrics):
        plans.append(get_physical_plan(df))
        return original_write(df, path, **metrics)

    monkeypatch.setattr(scratch, "write_measured", capture_plan)
    remove_repeated_lines(documents(spark, [(1, "a line")]))
    assert sum(plan.count("array_intersect") for plan in plans) == 1


@pytest.mark.parametrize("threshold", [0.1, 1 / 3, 0.5, 0.7, 0.8, 0.85, 1.0])
def test_max_symmetric_difference_matches_jaccard_threshold(spark, threshold):
    max_diff_col = _max_symmetric_difference(
        F.col("id"), LineSimilarityConfig(threshold=threshold)
    )
    for total, max_diff in spark.range(2, 3000).select("id", max_diff_col).collect():
        assert (
            (total - max_diff) / (total + max_diff)
            >= threshold
            > (total - max_diff - 1) / (total + max_diff + 1)
        )


def test_job_uses_no_python_udfs_and_preserves_session_config(
    spark, tmp_path, monkeypatch
):
    documents(spark, [(1, "a line\nanother"), (2, "a line")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    original_write = scratch.write_measured
    plans = []
    original_conf = spark.conf.getAll

    def capture_plan(df, path, **metrics):
        plans.append(get_physical_plan(df))
        return original_write(df, path, **metrics)

    monkeypatch.setattr(scratch, "write_measured", capture_plan)
    result = jobs.repeated_lines(spark, str(tmp_path))
    assert row_multiset(result.select("doc_id", "n_removed")) == {(1, 0): 1, (2, 1): 1}
    assert plans and not any(
        "Python" in plan or "Arrow" in plan
        for plan in [*plans, get_physical_plan(result)]
    )
    assert spark.conf.getAll == original_conf


def test_text_is_hashed_per_document_not_per_line(spark, sample_dir):
    plan = get_physical_plan(
        _explode_lines(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    per_line, per_document = plan.split("Generate")
    assert "xxhash64(text" in per_document and "xxhash64(text" not in per_line


def test_sample_matches_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")[:150]
    assert run_line_dedup(spark, rows) == brute_force(rows)


def test_job_returns_result_for_every_row(spark, any_corpus):
    result = jobs.repeated_lines(spark, any_corpus)
    assert row_multiset(result.select("doc_id")) == Counter(
        read_rows(any_corpus, "documents", "doc_id")
    )
    assert result.where(
        "n_removed <> size(removed_lines) OR n_removed > n_lines"
    ).isEmpty()


def test_edge_cases_match_brute_force(spark, any_rule):
    long_line = " ".join(random_words(random.Random(0), 20_000))
    texts = [None, "", "\n \n\n", "ab\nab\r\n ab\nabc", "你好，世界🙂" * 3 + "\nab"]
    texts += [long_line, f"{long_line}!\n\nend", "-" * 300 + "\n" + "-" * 9]
    rows = [*enumerate(texts), (3, texts[3]), (None, "end\nnew"), (-1, "abc")]
    assert run_line_dedup(spark, rows, any_rule) == brute_force(rows)


def test_clusters_with_outliers_and_chains_match_brute_force(spark, any_scale):
    rng = random.Random(1)
    original = random_words(rng, 60)
    chain = [random_words(rng, 60)]
    while len(chain) < 30:
        chain.append(replace_random_words(rng, chain[-1], 2))
    variants = [
        replace_random_words(rng, original, rng.randint(1, 7)) for _ in range(60)
    ]
    lines = [
        *variants,
        *(replace_random_words(rng, line, 1) for line in variants),
        *chain,
        *[original] * 80,
    ]
    rng.shuffle(lines)
    rows = [
        (start, "\n".join(map(" ".join, lines[start : start + 5])))
        for start in range(0, len(lines), 5)
    ]
    assert run_line_dedup(
        spark, rows, LineSimilarityConfig(strip_lines=8)
    ) == brute_force(rows)


def test_outliers_are_compared_when_neither_matches_bucket_leader(spark):
    leader = " ".join(random_words(random.Random(2), 200))
    suffixes = [
        " ".join(random_words(random.Random(seed), 60)) for seed in range(3, 23)
    ]
    rows = list(
        enumerate(
            [
                leader,
                leader,
                *(f"{leader} {suffix}{punct}" for suffix in suffixes for punct in ".!"),
            ]
        )
    )
    assert run_line_dedup(
        spark, rows, LineSimilarityConfig(n_bands=2, band_rows=1)
    ) == brute_force(rows)


def test_recall_at_threshold_is_high_across_line_lengths(spark, any_rule):
    rng = random.Random(3)
    sizes = [size for size in (10, 40, 100) for _ in range(500)]
    lines = ["".join(rng.choices("abcdefghijklmnop", k=size + 6)) for size in sizes]
    rows = [
        (doc_id, f"{line}\n{line[sizes[doc_id] // 5 :]}")
        for doc_id, line in enumerate(lines)
    ]
    detected = Counter(
        sizes[doc_id]
        for doc_id, *_, n_removed in run_line_dedup(spark, rows, any_rule)
        if n_removed
    )
    assert all(detected[size] >= 0.99 * 500 for size in sizes)


def test_union_find_labels_components_by_smallest_node(spark, any_scale):
    rng = random.Random(4)
    path = rng.sample(range(200), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((rng.randrange(200), rng.randrange(200)) for _ in range(50)),
    ]
    roots = find_roots(spark.createDataFrame(edges, "a long, b long"))
    assert row_multiset(roots) == Counter(
        (node, root)
        for node, root in enumerate(connected_component_labels(200, edges))
        if node != root
    )
