"""The character network on key formats that its training never showed; all credentials are made up for the test."""

import numpy as np

from ledgerlens.llm.secret_scan import fit_secret_network, secret_spans

LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORDS = "the quick report of section twelve says that our server kept well-known data under review for years".split()


def test_hidden_key_formats_are_found_and_harmless_strings_left_alone(spark):
    random = np.random.default_rng(2)
    draw = lambda alphabet, n: "".join(random.choice(list(alphabet), n))
    prose = lambda: " ".join(random.choice(WORDS, 12))
    address = lambda: ".".join(map(str, random.integers(0, 256, 4)))
    harmless = [address, lambda: f"user{random.integers(99)}.example.com", lambda: f"{random.integers(1000, 9999)}-0{random.integers(1, 9)}-{random.integers(10, 28)}",
                lambda: f"/srv/data{random.integers(9)}/part-{random.integers(9999)}.txt", lambda: str(random.integers(10**9, 10**15)), lambda: f"v{random.integers(9)}.{random.integers(20)}.{random.integers(9)}-beta"]
    taught = [(i, f"{prose()} {harmless[i % 6]()} {prose()} token = \"{draw('0123456789abcdef', 40)}\" {prose()}") for i in range(600)]
    network = fit_secret_network(spark.createDataFrame(taught, "doc_id long, text string"))
    hidden = [lambda: "ghp_" + draw(LETTERS + "0123456789", 36), lambda: draw(LETTERS + "0123456789+/", 43) + "=",
              lambda: "/srv/data/with/a/long/path/before/the/key/" + draw(LETTERS + "0123456789", 40)]
    asked = [(i, f"{prose()} {(hidden[i % 3] if i % 2 else harmless[i // 2 % 6])()} {prose()}") for i in range(600)]
    found = {r.doc_id: r.spans for r in secret_spans(spark.createDataFrame(asked, "doc_id long, text string"), network).collect()}
    for kind in range(3):
        assert np.mean([found[i].startswith("learned:") for i in found if i % 2 and i % 3 == kind]) >= 0.9
    assert np.mean([found[i] == "" for i in found if i % 2 == 0]) >= 0.99
    assert all(found[i] == "" for i in found if i % 12 == 0)  # addresses


def test_many_spans_in_one_text_take_no_square_time(spark):
    text = "token = abcdef1 x9y8z7w6 " * 40_000
    row = secret_spans(spark.createDataFrame([(1, text)], "doc_id long, text string"), None).first()
    assert row.n_assign == 40_000
