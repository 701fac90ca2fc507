"""IVF index tuning: measure recall and scan cost for different probe counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    try_divide,
    when,
)

from pictolex.operators.vector.exact import exact_search
from pictolex.operators.vector.ivf import InvertedFile
from pictolex.operators.vector.search import Search
from pictolex.runtime import materialize


def recall_curve(
    index: InvertedFile, queries: DataFrame, search: Search, probe_counts: Sequence[int]
) -> DataFrame:
    """Compute the recall and the fraction of the corpus scanned for each probe count.

    An IVF search returns an exact hit if and only if it probes that hit's cell. One exact search, plus the position
    of each hit's cell in its query's probe order, is therefore enough to evaluate all probe counts.
    """
    spark = queries.sparkSession
    key = list(search.query_key)
    routed = index.route(search.valid_queries(queries), max(probe_counts), reach=lit(0))
    probes = materialize(
        routed.select(*key, posexplode("cells").alias("place", "cell"))
    )
    corpus = index.rows.withColumnRenamed("cell", "home")
    ground_truth = exact_search(
        queries, corpus, replace(search, carry=("home",))
    ).withColumnRenamed("home", "cell")
    cell_sizes = spark.createDataFrame(
        pa.table({"cell": np.arange(len(index.sizes)), "size": index.sizes})
    )

    hits = ground_truth.join(probes, [*key, "cell"], "left").select(
        "place", lit(True).alias("is_hit")
    )
    scans = probes.join(broadcast(cell_sizes), "cell").select("place", "size")
    # Add a placeholder row, ignored by the aggregates, so every probe count is reported even when there are no hits.
    events = hits.unionByName(scans, True).unionByName(spark.range(1), True)
    is_probed = col("place") < col("nprobe")
    totals = (
        events.withColumn("nprobe", explode(array(*map(lit, probe_counts))))
        .groupBy("nprobe")
        .agg(
            count("is_hit").alias("n_exact"),
            count_if(col("is_hit") & is_probed).alias("n_found"),
            F.sum(when(is_probed, col("size").cast("double"))).alias("n_scanned"),
            count(when(col("place") == 0, col("size"))).alias("n_queries"),
        )
    )
    return totals.select(
        "nprobe",
        "n_exact",
        "n_found",
        try_divide("n_found", "n_exact").alias("recall"),
        try_divide("n_scanned", col("n_queries") * float(index.sizes.sum())).alias(
            "scanned_share"
        ),
    )
