"""Vectors of a length that few others have are linked too."""

import numpy as np
from pyspark.sql import functions as F

from spinlog.llm import near_vectors


def test_rare_length_among_many_vectors(spark):
    # The ids that a sample ordered by hash takes last.
    last = [r.id for r in spark.range(4000).orderBy(F.xxhash64(F.col("id").cast("string")).desc()).limit(2).collect()]
    rows = np.random.default_rng(5).normal(size=(4000, 16)).tolist()
    rows[last[0]], rows[last[1]] = [1.0, 2.0, 3.0], [1.0, 2.0, 3.1]
    got = near_vectors.near_groups(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"))
    found = {r.vec_id: (r.n_links, r.component_id) for r in got.collect()}
    assert len(found) == 4000 and None not in {n for n, _ in found.values()}
    assert [found[i] for i in last] == [(1, min(last))] * 2
