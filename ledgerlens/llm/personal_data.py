"""Personal data in documents by weak supervision, in native expressions only.

Fixed formats (e-mail and network addresses, payment cards, international phone numbers) always count.  Looser strings of digits and
handles are candidates.  Three labelers vote on every span: its format, a gazetteer of words that announce such data,
and the characters around it.  Expectation maximisation over the counts of vote patterns estimates how reliable each labeler is
and how likely each pattern marks personal data.  A naive Bayes classifier over the span's own traits is then
trained on these chances, and adds the candidates that it finds likelier than not.

Texts are read once.  The vote patterns and traits form a table of fixed size, whatever the corpus, so the estimation runs on counts.

Edge cases: null and empty texts hold nothing; spans are in code points, end exclusive; a candidate that touches a fixed format isn't added;
repeated documents are each reported.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

#: Fixed formats in the order in which spans of one start are listed. Possessive runs match what plain ones would, in linear time.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold for a format to occur in it.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: Local phone numbers, national numbers in groups, and handles.
CANDIDATE = r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])|(?<![0-9.-])[0-9]{3}-[0-9]{2,3}-[0-9]{4}(?![0-9-])|(?<![A-Za-z0-9._%+@-])@[A-Za-z0-9_]{3,}"
ADDED = "likely"
#: Words that announce personal data.
GAZETTEER = ("account", "address", "call", "card", "contact", "email", "fax", "mail", "mobile", "phone", "reach", "ssn", "tel", "user", "visa")
CONTEXT = 24
ROUNDS = 50


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, text: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda x: F.coalesce(x.try_cast("int") <= 255, F.regexp_like(x, F.lit("^0*[0-9]{1,2}$"))))
    if kind == "card":
        return F.length(_digits(text)).between(12, 19) & F.call_function("luhn_check", _digits(text))
    if kind == "phone":
        return F.length(_digits(text)).between(9, 15)
    return F.lit(True)


def _spans(text: Column, kind: str, pattern: str, needs: str = "") -> Column:
    """The valid matches of a pattern with their places, from the gaps that splitting by it leaves."""
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,name:string,text:string>>")
    number = [*FORMATS, ADDED].index(kind)

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), F.lit(kind).alias("name"), x["match"].alias("text"))
        keep = x["match"].isNotNull() & _valid(kind, x["match"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda s: s["spans"])
    return F.when(F.rlike(text, F.lit(r"[0-9@]")) & F.contains(text, F.lit(needs)), found).otherwise(empty)


def _votes(text: Column, span: Column) -> list[Column]:
    """Each labeler's vote: 1 for personal data, 0 against."""
    start = F.greatest(span["start"] - CONTEXT, F.lit(0))
    before = F.lower(F.substring(text, start + 1, span["start"] - start))
    beside = F.concat(F.substring(text, span["start"], F.when(span["start"] > 0, 1).otherwise(0)), F.substring(text, span["end"] + 1, F.lit(1)))
    return [(span["kind"] < len(FORMATS)).cast("int"), F.rlike(before, F.lit(rf"\b(?:{'|'.join(GAZETTEER)})\b")).cast("int"), (~F.rlike(beside, F.lit(r"[A-Za-z0-9$%#=/_]"))).cast("int")]


def _traits(text: Column) -> list[Column]:
    """A span's own traits, each one of a few values."""
    n = F.length(_digits(text))
    return [F.when(n == 0, 0).when(n < 9, 1).when(n < 12, 2).otherwise(3), F.rlike(text, F.lit("[ ()-]")).cast("int"), F.rlike(text, F.lit("[A-Za-z]")).cast("int"), F.contains(text, F.lit("@")).cast("int")]


def estimated(patterns: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """The chance that each vote pattern marks personal data, from the labelers' agreement alone."""
    chance = {v: (sum(v) + 0.5) / (len(v) + 1) for v in patterns}
    for _ in range(ROUNDS):
        mass = {True: sum(n * chance[v] for v, n in patterns.items()) + 1, False: sum(n * (1 - chance[v]) for v, n in patterns.items()) + 1}
        weight = lambda v, own: patterns[v] * (chance[v] if own else 1 - chance[v])
        says = {own: [(sum(weight(v, own) for v in patterns if v[k]) + (0.8 if own else 0.2)) / mass[own] for k in range(3)] for own in mass} if patterns else {}
        level = lambda v, own: log(mass[own]) + sum(log(min(1 - 1e-6, max(1e-6, p if x else 1 - p))) for x, p in zip(v, says[own]))
        chance = {v: 1 / (1 + exp(min(50, level(v, False) - level(v, True)))) for v in patterns}
    return chance


def _classifier(counts: list[tuple[tuple[int, ...], tuple[int, ...], int]]) -> tuple[float, list[dict[int, float]]]:
    """Naive Bayes weights (in log odds) of the traits, trained on the estimated chances."""
    votes: dict[tuple[int, ...], int] = {}
    for v, _, n in counts:
        votes[v] = votes.get(v, 0) + n
    chance = estimated(votes)
    good = 1 + sum(n * chance[v] for v, _, n in counts)
    bad = 1 + sum(n * (1 - chance[v]) for v, _, n in counts)
    weights = []
    for k in range(4):
        of = {x: (0.5 + sum(n * chance[v] for v, t, n in counts if t[k] == x), 0.5 + sum(n * (1 - chance[v]) for v, t, n in counts if t[k] == x)) for x in range(4)}
        weights.append({x: log(a / good) - log(b / bad) for x, (a, b) in of.items()})
    return log(good / bad), weights


def personal_data_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` and ``spans`` of every row.

    Spans are ``kind:start:end`` by start and then kind; the checksum covers those of the fixed formats.
    """
    text = F.col("text")
    texts = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = texts.select("doc_id", "text", F.array_sort(F.concat(*(_spans(text, k, p, NEEDS[k]) for k, p in FORMATS.items()))).alias("base"), _spans(text, ADDED, CANDIDATE).alias("loose"))
    loose = F.filter("loose", lambda x: ~F.exists("base", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    judged = lambda c: F.transform(c, lambda x: F.struct(x["start"], x["kind"], x["end"], x["name"], F.array(*_votes(text, x)).alias("votes"), F.array(*_traits(x["text"])).alias("traits")))
    rows = stored(found.withColumn("loose", loose).select("doc_id", judged("base").alias("base"), judged("loose").alias("loose")))
    patterns = rows.select(F.explode(F.concat("base", "loose")).alias("s")).groupBy("s.votes", "s.traits").count().collect()
    prior, weights = _classifier([(tuple(v), tuple(t), n) for v, t, n in patterns])

    def odds(x: Column) -> Column:
        total = F.lit(prior)
        for k, own in enumerate(weights):
            total = total + F.get(F.array(*(F.lit(own[i]) for i in range(4))), x["traits"][k])
        return total

    listed = lambda c: F.array_join(F.transform(c, lambda x: F.concat_ws(":", x["name"], x["start"], x["end"])), ",")
    count = lambda k: F.size(F.filter("base", lambda x: x["name"] == k)).cast("long").alias(f"n_{k}")
    return rows.select("doc_id", *map(count, FORMATS), F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
                       listed(F.array_sort(F.concat("base", F.filter("loose", lambda x: odds(x) > 0)))).alias("spans"))
