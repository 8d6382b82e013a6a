"""The toxicity tagger on small rows; the insults are made-up words."""

import numpy as np
import pytest

from ledgerlens.llm.toxic_spans import backward, fit_toxicity, forward, with_toxicity

PLAIN = "the river runs past a quiet mill where two old men mend their nets every evening".split()


@pytest.fixture(scope="module")
def documents(spark):
    rows = []
    for i in range(120):
        words = [PLAIN[(i * 7 + k * k) % len(PLAIN)] for k in range(12)]
        if i % 3 == 0:
            words[i % 10 + 1] = "grumblefoo" + "abcdefgh"[i % 8]
        rows.append((i, " ".join(words) + ".", "clash"))
    rows += [(900, "É: you GRUMBLEFOOZ! Yes.", "clash"), (901, "A quiet river.", "clash"), (902, None, "clash"), (903, "", "clash"), (904, "mill " * 20_000, "clash"), (None, "grumblefooa", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)] + [(91, None), (None, 1)], "doc_id long, toxic int")


def test_unseen_inflections_are_found_with_their_places(documents, labels):
    rows = {r.doc_id: r for r in with_toxicity(documents, fit_toxicity(documents, labels)).collect()}
    assert len(rows) == 126 and all(0 <= r.toxicity <= 1 for r in rows.values())
    assert all((rows[i].toxicity >= 0.5) == (i % 3 == 0) for i in range(90, 120))
    assert [tuple(s) for s in rows[900].toxic_spans] == [(7, 18)] and rows[900].toxicity > 0.5 and rows[None].toxicity > 0.5
    assert all(rows[i].toxicity < 0.1 and not rows[i].toxic_spans for i in (901, 902, 903, 904))


def test_without_both_labels_every_score_is_their_share(documents, labels):
    for known in (labels.limit(0), labels.where("toxic = 0")):
        assert with_toxicity(documents, fit_toxicity(documents, known)).where("toxicity < 0.01 and size(toxic_spans) = 0").count() == 126
    model = fit_toxicity(documents.limit(0), labels)
    assert with_toxicity(documents.limit(0), model).count() == 0


def test_chances_equal_a_sum_over_all_taggings():
    odds, enter, stay = np.array([0.5, 3.0, 0.2, 0.0, 2.0, 0.0]), 0.3, 1.7
    ends = np.array([3, 5])
    r, q = forward(odds, ends, enter, stay), backward(odds, ends, enter, stay)
    total, toxic = 0.0, np.zeros(5)
    for tags in np.ndindex(*[2] * 5):
        weight, before = 1.0, 0
        for x, y in zip(odds, tags):
            weight *= (x * (stay if before else enter)) if y else 1
            before = y
        total += weight
        toxic += weight * np.array(tags)
    assert np.allclose(toxic / total, (r * q / (1 + r * q))[:5]) and np.isclose(np.log1p(r).sum(), np.log(total))
