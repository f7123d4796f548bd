"""Components of a link table, and the files that their passes leave."""

from __future__ import annotations

from revcast.llm import components
from revcast.sources.tables import write_table


def test_few_links_are_written_by_few_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(components, "workspace", lambda *_: str(tmp_path))
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        links = spark.range(400).selectExpr("id as a", "id - id % 4 as b")
        found = {row["node"]: row["component"] for row in components.connected_components(links).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == {node: node - node % 4 for node in range(400)}
    assert 0 < len(list(tmp_path.glob("1/*.parquet"))) <= spark.sparkContext.defaultParallelism


def test_few_links_are_one_file_in_every_pass(spark, many_partitions, tmp_path, monkeypatch):
    monkeypatch.setattr(components, "workspace", lambda *_: str(tmp_path))
    links = spark.range(400).selectExpr("id as a", "id - id % 4 as b")
    assert components.connected_components(links).count() == 400
    passes = [len(list(folder.glob("*.parquet"))) for folder in tmp_path.iterdir()]
    assert len(passes) > 1 and set(passes) == {1}


def test_few_links_are_followed_without_a_shuffle(spark, many_partitions, monkeypatch):
    plans = []

    def written(table, path):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return write_table(table, path)

    monkeypatch.setattr(components, "write_table", written)
    chain = spark.range(1, 100).selectExpr("id as a", "id - 1 as b")
    assert {row["component"] for row in components.connected_components(chain).collect()} == {0}
    assert len(plans) > 2 and not any("hashpartitioning" in plan for plan in plans[1:])
