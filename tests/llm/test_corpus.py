"""Tests for materialising intermediate tables, including task failures during writes."""

from pyspark import TaskContext

from rotorwake.llm import jaccard_join
from rotorwake.llm.corpus import materialise
from rotorwake.storage import get_shared_dir
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import make_documents_df, generate_text


def test_materialise_writes_to_shared_dir_and_preserves_spark_conf(spark):
    original_conf = spark.conf.getAll
    materialised_df = materialise(spark.range(3), "test")
    assert all(get_shared_dir(spark) in path for path in materialised_df.inputFiles())
    assert materialised_df.count() == 3 and spark.conf.getAll == original_conf


def test_task_retries_do_not_double_count_edges(spark, tmp_path, monkeypatch):
    original_summarise = jaccard_join._summarise_links
    failure_marker = tmp_path / "lost"

    def summarise_then_fail_first_attempt(batches, rule):
        yield from original_summarise(batches, rule)
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise RuntimeError("made-up loss of an executor")

    monkeypatch.setattr(
        jaccard_join, "_summarise_links", summarise_then_fail_first_attempt
    )
    texts = {n: generate_text(n % 4, 100 + n) for n in range(12)}
    clusters_df = jaccard_join.cluster_near_duplicates(make_documents_df(spark, texts))
    assert_same_rows(
        clusters_df.drop("copy_of"), brute_force.compute_similarity_classes(texts)
    )
    assert failure_marker.exists()
