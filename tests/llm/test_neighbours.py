"""Recall of the neighbour search where a few vectors are far longer than the rest."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from logfold.llm import neighbours


@pytest.mark.parametrize("factor", [1, 100, 1e13])
def test_recall_with_one_long_vector(spark, factor):
    draw = np.random.default_rng(11)
    vectors = draw.normal(size=(3000, 16))
    vectors[1234] *= factor
    vectors[100:400] = vectors[99]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    rows = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, count=20, block_rows=700).collect()
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in rows}
    assert len(found) == len(rows) == 150 * 20
    hits = []
    for query in range(0, 3000, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        own = [found[query, rank] for rank in range(1, 21)]
        assert all(score == scores[i] for i, score in own) and own == sorted(own, key=lambda pair: (-pair[1], pair[0]))
        hits.append(len({i for i, _ in own} & set(best)) / 20)
    assert np.mean(hits) >= 0.95 and min(hits) >= 0.5
