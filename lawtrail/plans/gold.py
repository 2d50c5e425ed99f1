"""Gold job: rebuild the star schema from history and publish the five tables together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lawtrail.operators import marts as G
from lawtrail.operators import quality as Q
from lawtrail.plans.silver import Warehouse, load
from lawtrail.session import new_scratch_dir
from lawtrail.sources import generations
from lawtrail.sources import snapshots as S
from lawtrail.sources.generations import current_generation


def read_star(spark: SparkSession, out: str) -> dict[str, DataFrame] | None:
    gen = current_generation(spark, out)
    if gen is None:
        return None
    return {t: spark.read.parquet(f"{out}/{gen}/{t}") for t in G.STAR_TABLES}


def publish(spark: SparkSession, wh: Warehouse, out: str, check: bool = True) -> DataFrame:
    """Write the star schema of the warehouse's history as a new generation and switch to it.

    With ``check``, article links that break integrity stop the refresh
    before anything is published.  Returns table_name, row_count of the
    published tables.
    """
    h = wh.history()
    if check and not Q.check_article_links(h.links, h.articles, h.chapters, h.versions).isEmpty():
        raise ValueError("article links violate integrity; star schema not published")

    def write(folder: str) -> None:
        for name, df in G.build_star(spark, h).items():
            df.write.parquet(f"{folder}/{name}")

    generations.replace(spark, out, write)
    star = read_star(spark, out)
    return Q.table_row_counts(spark, star)


def refresh_gold(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """History of all objects (empty ledger), then the star schema published under ``out``; returns its row counts."""
    work = out or new_scratch_dir(spark, "gold")
    wh = Warehouse(spark, f"{work}/warehouse")
    load(spark, wh, S.read_table(spark, root, "snapshots"), S.read_table(spark, root, "sources"))
    return publish(spark, wh, f"{work}/star")
