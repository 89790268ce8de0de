"""Personal data in texts: fixed patterns, widened by bootstrapped contexts.

E-mail addresses, IP addresses, card and phone numbers that match strict rules
are the seeds. The words before a seed form a lexical pattern. Patterns and the
identifier-like strings that follow them are a graph, on which beliefs pass
back and forth: a pattern is as good as the share of believed strings after it,
a string as good as its patterns. Strings that break the strict rules but stand
after trusted patterns are reported too. All steps are SQL expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import parked, read_texts

KINDS = ("email", "ip", "card", "phone")
# Each pattern starts only where a run of its characters starts, so long runs are read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Strings that could be identifiers: runs of other than white space with an at sign or seven digits.
LOOSE = r"(?<!\S)(?:[^\s@]*+@|(?:[^\s0-9]*+[0-9]){7})\S*+"
# Numbers of 7 to 19 digits in groups that spaces part, as in (020) 7946 0958. A number goes on after a space
# only if what stands before it is no whole number: neither seven digits in a row nor ten in all.
_JOINT = r"(?: ?\(|\)[ .-]?|[ .-])?"
GROUPED = (
    r"(?<!\S)(?<![0-9] )(?=[0-9().-]++ \(?[0-9])(?!\(?[0-9]{7}|(?:[^\s0-9]*+[0-9]){10})"
    rf"\(?[0-9](?:{_JOINT}[0-9]){{6,18}}+(?!{_JOINT}[0-9])"
)

CONTEXT_WORDS = 2
ROUNDS = 3
# At most so many documents' spans are sent to all executors; more are joined by shuffle.
MOST_SENT_MASKS = 100_000
# A pattern is trusted from so many different seeds and this share of believed strings on.
LEAST_SEEDS = 4
TRUSTED = 0.7

_ONE_SPAN = "struct<kind:string,start:int,end:int,said:string,before:string>"
_SPAN = f"array<{_ONE_SPAN}>"
# Long lists of spans are worked on in runs of so many.
CHUNK = 256


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _holds(kind: str, said: Column) -> Column:
    """Whether a match of the kind's pattern is one."""
    if kind == "ip":
        return F.forall(F.split(said, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.lpad(F.ltrim(p, F.lit("0")), 3, "0") <= "255"))
    if kind == "card":
        return F.call_function("luhn_check", _digits(said))
    if kind == "phone":
        return F.length(_digits(said)).between(8, 15)
    return F.lit(True)


def _valid(kind: str) -> Callable[[Column], Column]:
    return lambda span: _holds(kind, span["said"])


def _of(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _chunks(items: Column) -> Column:
    """A list as a list of runs of ``CHUNK`` items; an empty list is one empty run."""
    last = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / CHUNK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda c: F.slice(items, c * CHUNK + 1, F.lit(CHUNK)))


def _scan(items: Column, kind: str, step: Callable[[Column, Column, Column], tuple[Column, Column]], view: Callable[[Column, Column], Column]) -> Column:
    """Go through ``items`` carrying a place in the text; returns the last place (``at``) and the list of outputs (``out``).

    ``step(at, item, view)`` gives the next place and an output of type ``kind``;
    ``view(at, chunk)`` is computed once for each run of items. Adding to a list
    copies it, so outputs are gathered run by run and long lists take linear time.
    """
    def run(at: Column, chunk: Column) -> Column:
        def add(seen: Column) -> Callable[[Column, Column], Column]:
            def one(done: Column, item: Column) -> Column:
                place, out = step(done["at"], item, seen)
                return F.struct(place.alias("at"), F.concat(done["out"], F.array(out)).alias("out"))
            return one
        start = F.struct(at.alias("at"), F.array().cast(f"array<{kind}>").alias("out"))
        return _with(view(at, chunk), lambda seen: F.aggregate(chunk, start, add(seen)))

    def join(done: Column, chunk: Column) -> Column:
        return _with(run(done["at"], chunk), lambda r: F.struct(r["at"].alias("at"), F.concat(done["out"], F.array(r["out"])).alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("out"))
    done = F.aggregate(_with(items, _chunks), start, join)
    return _with(done, lambda d: F.struct(d["at"].alias("at"), F.flatten(d["out"]).alias("out")))


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Every match with its place, in characters, and the words before it."""
    gaps = F.split(text, pattern)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def step(at: Column, one: Column, _: Column) -> tuple[Column, Column]:
        begin = at + F.length(one["gap"])
        end = begin + F.length(one["said"])
        before = F.lower(F.regexp_extract(F.substring(one["gap"], -60, 60), r"(?:\S+\s+){%d}$" % CONTEXT_WORDS, 0))
        return end, F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), one["said"].alias("said"), before.alias("before"))

    pairs = _with(found, lambda said: F.arrays_zip(F.slice(gaps, F.lit(1), F.size(said)).alias("gap"), said.alias("said")))
    listed = _scan(pairs, _ONE_SPAN, step, lambda at, chunk: F.lit(0))["out"]
    return F.when(text.rlike(pattern), listed).otherwise(F.array().cast(_SPAN))


def _named(span: Column) -> Column:
    return F.concat_ws(":", span["kind"], span["start"], span["end"])


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, _named), ",")


def strict_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text) to the spans that meet the strict rules, and the other identifier-like strings."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), text.alias("text"))
    for kind in KINDS:
        may = F.col("text").contains("@") if kind == "email" else F.col("text").rlike("[0-9]")
        listed = F.when(may, _matches(F.col("text"), kind, PATTERNS[kind])).otherwise(F.array().cast(_SPAN))
        rows = rows.withColumn(kind, F.filter(listed, _valid(kind)))
    loose = F.concat(_matches(F.col("text"), "loose", LOOSE), _matches(F.col("text"), "loose", GROUPED))
    loose = F.when(F.col("text").rlike("[0-9@]"), loose).otherwise(F.array().cast(_SPAN))
    return rows.select("doc_id", "version", F.concat(*KINDS).alias("strict"), loose.alias("loose"))


def _without(spans: Column, others: Column, clash: Callable[[Column, Column], Column]) -> Column:
    """The spans that clash with none of the others; only spans that share a character can clash.

    The others are put in order and looked up by runs, so that not every span meets every other one.
    """
    def ranged(run: Column) -> Column:
        return F.struct(F.array_min(F.transform(run, lambda s: s["start"])).alias("start"), F.array_max(F.transform(run, lambda s: s["end"])).alias("end"), run.alias("run"))

    def meets(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    placed = F.array_sort(F.transform(others, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    runs = F.transform(_with(placed, _chunks), ranged)
    left = _with(runs, lambda rs: F.filter(spans, lambda s: ~F.exists(rs, lambda r: meets(r, s) & F.exists(r["run"], lambda t: meets(t, s) & clash(t, s)))))
    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(left)


def _holds_whole(longer: Column, span: Column) -> Column:
    """Whether a longer span of the same kind holds this one."""
    inside = (longer["start"] <= span["start"]) & (span["end"] <= longer["end"])
    return (longer["kind"] == span["kind"]) & inside & (longer["end"] - longer["start"] > span["end"] - span["start"])


def _like(said: Column) -> dict[str, Column]:
    """Which kinds a string outside the strict rules can be at all."""
    digits = F.length(_digits(said))
    return {"email": said.contains("@") & (F.length(said) >= 6), "ip": said.rlike(r"[0-9]+\.[0-9]+\.[0-9]+"), "card": digits.between(12, 19), "phone": digits.between(7, 15)}


def trusted_strings(found: DataFrame) -> DataFrame:
    """(before, kind) patterns worth trusting, found by passing beliefs over the pattern-string graph."""
    def seen(column: str) -> DataFrame:
        return found.select(F.explode(column).alias("s")).select("s.before", "s.kind", "s.said").where("before <> ''")

    seeds = seen("strict").distinct()
    # Only patterns with enough different seeds can become trusted, so the graph is built around them.
    rich = parked(seeds.groupBy("before", "kind").agg(F.count("*").alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS), "patterns")
    others = seen("loose").select("before", "said").distinct()
    edges = parked(
        seeds.join(rich, ["before", "kind"]).select("before", "kind", "said", F.lit(1.0).alias("seed"))
        .union(others.join(rich, "before").select("before", "kind", "said", F.lit(0.0))),
        "edges",
    )
    belief = edges.withColumn("belief", F.col("seed"))
    for _ in range(ROUNDS):
        patterns = parked(belief.groupBy("before", "kind").agg((F.sum("belief") / (F.count("*") + 1)).alias("trust")), "trust")
        scored = edges.join(patterns, ["before", "kind"])
        strings = parked(scored.groupBy("said", "kind").agg(F.max("seed").alias("known"), (1 - F.exp(F.sum(F.log(1 - F.least("trust", F.lit(0.99)))))).alias("reached")), "strings")
        belief = edges.join(strings, ["said", "kind"]).select("before", "kind", F.greatest("known", "reached").alias("belief"))
    return patterns.where(F.col("trust") >= TRUSTED).select("before", "kind")


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text) to doc_id, version (hash of the text), ``strict`` and ``added`` spans.

    Null and empty texts have no spans. Repeated rows are returned each.
    Strict spans come by kind, then place; places count characters, ends
    exclusive. ``added`` holds the strings that only their context gives away.
    """
    found = parked(strict_spans(docs), "spans").withColumn("loose", _without(F.col("loose"), F.col("strict"), lambda strict, loose: F.lit(True)))
    trusted = trusted_strings(found)
    loose = found.select("doc_id", "version", F.explode("loose").alias("s")).select("doc_id", "version", "s.*").drop("kind")
    like = F.lit(False)
    for kind, can in _like(F.col("said")).items():
        like = like | ((F.col("kind") == kind) & can)
    span = F.struct("kind", "start", "end", "said", "before")
    added = loose.join(trusted, "before").where(like).groupBy("doc_id", "version").agg(F.collect_set(span).alias("added"))
    added = added.withColumn("added", _without(F.col("added"), F.col("added"), _holds_whole))
    return found.join(parked(added, "added"), ["doc_id", "version"], "left").select(
        "doc_id", "version", "strict", F.coalesce("added", F.array().cast(_SPAN)).alias("added"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace every span in ``text`` by its kind in angle brackets; other columns stay, n_chars follows."""
    spans = F.array_sort(F.transform(F.concat("strict", "added"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    found = personal_spans(docs).select("doc_id", F.col("version").alias("__version"), spans.alias("__spans")).where(F.size("__spans") > 0).distinct()

    def view(at: Column, chunk: Column) -> Column:
        # The part of the text that this run of spans cuts: finding a place takes time from the text's start.
        return F.struct(at.alias("from"), F.substring("text", at + 1, F.greatest(F.element_at(chunk, -1)["start"] - at, F.lit(0))).alias("part"))

    def step(at: Column, s: Column, seen: Column) -> tuple[Column, Column]:
        # A span that begins inside the one before it only moves the place where the text goes on.
        cut = F.substring(seen["part"], at - seen["from"] + 1, s["start"] - at)
        return F.greatest(at, s["end"]), F.when(s["start"] >= at, F.concat(cut, F.lit("<"), s["kind"], F.lit(">"))).otherwise("")

    found = parked(found, "masks")
    few = found.limit(MOST_SENT_MASKS + 1).count() <= MOST_SENT_MASKS
    joined = docs.withColumn("__version", F.xxhash64("text")).join(F.broadcast(found) if few else found, ["doc_id", "__version"], "left")
    masked = _with(_scan(F.col("__spans"), "string", step, view), lambda done: F.concat(F.array_join(done["out"], ""), F.substring("text", done["at"] + 1, F.length("text"))))
    masked = joined.withColumn("text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(masked))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.col("__spans").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return masked.select(*docs.columns)


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document; the counts are of strict spans."""
    found = personal_spans(read_texts(spark, tables_dir))
    rank = F.create_map(*[F.lit(x) for pair in enumerate(KINDS) for x in reversed(pair)])
    placed = F.transform(F.concat("strict", "added"), lambda s: F.struct(rank[s["kind"]].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select(
        "doc_id",
        *[F.size(F.filter("strict", _of(k))).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(_joined(F.col("strict")), 256).alias("base_sha256"),
        F.array_join(F.array_distinct(F.transform(F.array_sort(placed), _named)), ",").alias("spans"),
    )
