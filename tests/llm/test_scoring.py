"""Scoring by the recurrent network: texts share streams, and documents are read once."""

import numpy as np
import pytest

from pillbox.llm import scoring
from pillbox.llm.gated import GatedNetwork


def test_texts_score_the_same_alone_and_in_shared_streams():
    rng = np.random.default_rng(3)
    texts = [np.append(rng.integers(1, 9, n), 0) for n in [*rng.integers(0, 12, 600), 700]]
    starts = np.cumsum([0, *map(len, texts)])
    network = GatedNetwork(9)
    together = network.score(np.concatenate(texts), starts)
    for i in (0, 1, 255, 256, 599, 600):
        assert together[i] == pytest.approx(network.score(texts[i], np.array([0, len(texts[i])]))[0], rel=1e-4)


def test_scoring_reads_each_document_once(spark):
    documents = spark.createDataFrame([(i, f"some words stand here {i}") for i in range(20)], "doc_id long, text string")
    found = scoring.count_words(documents)
    counts = spark.createDataFrame(found.collect(), found.schema)
    scored = scoring.score(documents.union(documents.limit(1)), scoring.fit(documents, counts), counts)
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert scored.count() == 21
