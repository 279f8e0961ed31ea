"""Personal data in texts, and the words that give it away.

Four kinds of personal data are found by their form: e-mail addresses, IP addresses, card numbers and phone numbers. They are
the protected entities. A word can reveal one of them without naming it: somebody who reads the word learns which address or
number belongs here. How much it reveals is estimated from the corpus. With ``N`` documents, of which ``n(e)`` hold the entity,
``n(w)`` the word and ``n(e, w)`` the word close to the entity,

    disclosure = PMI(e; w) / IC(e) = (log N n(e, w) / n(e) n(w)) / (log N / n(e))

is 1 if the word never occurs without the entity and near 0 if it tells nothing. Words above the lower threshold are to be
generalised, words above the upper one removed, wherever they occur. Copies of one text are no evidence that a word and an
entity belong together, so a word has to stand next to different words when it occurs near the entity.

Everything is a composition of built-in functions. No pattern can run into long backtracking: runs of characters are matched
possessively, from their first character on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.tables import stored

_LOCAL = "[A-Za-z0-9._%+-]"
_DOMAIN = "[A-Za-z0-9-]++"
# A card number has 12 to 19 digits; shorter runs of digits are passed over, longer ones dropped whole.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_DOMAIN}(?:\.{_DOMAIN})++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"
_WORD = r"[\p{L}\p{M}]{2,}+"
_REACH = 120  # characters before and after an entity that count as close to it

KEY = ["name", "print"]
SPAN = "struct<start: int, kind_no: int, kind: string, end: int>"


def _valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    count = F.length(digits)
    return (F.when(kind == "ip", match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
            .when(kind == "card", count.between(12, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", count.between(9, 15)).otherwise(F.lit(True)))


def _pieces(text: Column, pattern: Column) -> Column:
    """Every match with the length of the text since the match before it, and that text's first and last characters.

    The last entry has no match: it is the rest of the text."""
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.struct(
        F.length(g).alias("gap"), F.substring(g, 1, _REACH).alias("head"), F.substring(g, -_REACH, _REACH).alias("tail")))
    return F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))


def _placed(found: DataFrame) -> DataFrame:
    """Where each match lies: ``found`` has one row per key, kind and word with its ``pieces``."""
    of_text = Window.partitionBy(*KEY, "kind", "word").orderBy("at")
    size = F.col("piece.gap.gap") + F.coalesce(F.length("piece.match"), F.lit(0))
    return (found.select(*KEY, "kind", "word", F.posexplode("pieces").alias("at", "piece"))
            .select(*KEY, "kind", "word", F.col("piece.match").alias("match"), F.col("piece.gap.tail").alias("before"),
                    F.lead("piece.gap.head").over(of_text).alias("after"), F.sum(size).over(of_text).cast("int").alias("end"))
            .filter(F.col("match").isNotNull()).withColumn("start", F.col("end") - F.length("match")))


def _entities(texts: DataFrame) -> DataFrame:
    """All valid personal data by form."""
    may_hold = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+"))}
    some_digit = F.col("text").rlike("[0-9]")
    per_kind = F.array(*[
        F.when(may_hold.get(kind, some_digit), F.struct(F.lit(kind).alias("kind"),
                                                        _pieces(F.col("text"), F.lit(pattern)).alias("pieces")))
        for kind, pattern in PATTERNS.items()])
    found = (texts.select(*KEY, F.explode(per_kind).alias("found")).filter(F.size("found.pieces") > 1)
             .groupBy(*KEY, "found.kind").agg(F.first("found.pieces").alias("pieces"))  # repeated rows have equal pieces
             .withColumn("word", F.lit("")))
    return _placed(found).filter(_valid(F.col("kind"), F.col("match")))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def revealing_words(texts: DataFrame, entities: DataFrame, generalise: float, remove: float,
                    contexts: float) -> DataFrame:
    """Words that reveal an entity, with the most they disclose about any (``disclosure``) and what to do (``kind``)."""
    value = F.when(F.col("kind") == "email", F.lower("match")).when(F.col("kind") == "ip", F.col("match")).otherwise(
        F.regexp_replace("match", "[^0-9]", ""))
    near = _words(F.concat(F.regexp_replace("before", r"^[\p{L}\p{M}]+", ""), F.lit(" "),
                           F.regexp_replace("after", r"[\p{L}\p{M}]+$", "")))
    around = F.transform("near", lambda w, i: F.struct(
        w.alias("word"), F.xxhash64(F.get("near", i - 1), F.get("near", i + 1)).alias("around")))
    mentions = entities.select(*KEY, F.concat_ws(":", "kind", value).alias("entity"), near.alias("near"))
    known = mentions.groupBy("entity").agg(F.count_distinct(F.struct(*KEY)).alias("n_entity"))
    together = (mentions.select(*KEY, "entity", F.explode(around).alias("w")).distinct()
                .groupBy("entity", "w.word", "w.around").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("entity", "word").agg(F.sum("n").alias("n_both"), F.max("n").alias("most"))
                .filter(F.col("n_both") >= F.col("most") * contexts))
    suspects = stored(together.join(known, "entity").select("word", "n_entity", "n_both"), "private_suspects")
    # Words of all documents meet only the few suspects here.
    spread = (texts.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
              .join(suspects.select("word").distinct(), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n_word")))
    size = texts.agg(F.count(F.lit(1)).alias("n_all"))  # one row
    information = F.log2(F.col("n_all") / F.col("n_entity"))
    missing = F.log2(F.col("n_word") / F.least("n_both", "n_word"))
    told = F.when(information > 0, 1 - missing / information)
    return (suspects.join(spread, "word").crossJoin(F.broadcast(size)).groupBy("word").agg(F.max(told).alias("disclosure"))
            .filter(F.col("disclosure") >= generalise)
            .withColumn("kind", F.when(F.col("disclosure") >= remove, "remove").otherwise("generalise")))


def _occurrences(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Where the given words occur, in all texts."""
    hits = stored(texts.select(*KEY, F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
                  .join(words.select("word", "kind"), "word").distinct(), "private_hits")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{M}])\Q"), F.col("word"), F.lit(r"\E(?![\p{L}\p{M}])"))
    same = [texts[c].eqNullSafe(hits[c]) for c in KEY]
    found = texts.join(hits, same).select(*[hits[c] for c in KEY], "kind", "word",
                                          _pieces(F.lower("text"), pattern).alias("pieces"))
    return _placed(found.groupBy(*KEY, "kind", "word").agg(F.first("pieces").alias("pieces")))


def find(docs: DataFrame, generalise: float = 0.7, remove: float = 0.9, contexts: float = 3.0, doc_id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Every document's doc_id and text with its ``spans``: start, kind and end of all personal data and revealing words.

    Positions count characters; ``end`` is the first one after a span. Kinds are email, ip, card, phone, and ``generalise``
    or ``remove`` for revealing words. Spans are in order of start, then of kind, and may overlap. ``contexts`` is how many
    different surroundings a word needs near an entity, the most frequent one counting as one.

    There is one row per input row, repeated rows included. Null and empty texts have no spans, and other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).alias("name"), F.xxhash64(text).alias("print"), F.col(text).alias("text"))
    entities = stored(_entities(texts), "private_entities")
    words = stored(revealing_words(texts, entities, generalise, remove, contexts), "private_words")
    every = entities.unionByName(_occurrences(texts, words))
    kind_no = F.array_position(F.array(*map(F.lit, [*KINDS, "generalise", "remove"])), F.col("kind")).cast("int")
    spans = every.groupBy(*KEY).agg(F.array_sort(F.collect_set(
        F.struct("start", kind_no.alias("kind_no"), "kind", "end"))).alias("spans"))
    joined = texts.join(spans, [texts[c].eqNullSafe(spans[c]) for c in KEY], "left")
    return joined.select(texts["name"].alias("doc_id"), "text", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitised(found: DataFrame, kinds: Sequence[str] = (*KINDS, "generalise", "remove")) -> DataFrame:
    """The result of :func:`find` with a column ``safe_text``: removed words are gone, and other spans of the given kinds
    give way to their kind in square brackets (``[word]`` for generalised words). Of overlapping spans the first one counts;
    the rest of a later one that reaches beyond it goes too."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done, span):
        label = (F.when(span["end"] <= done["at"], "").when(span["kind"] == "remove", "")
                 .when(span["start"] < done["at"], "").when(span["kind"] == "generalise", "[word]")
                 .otherwise(F.concat(F.lit("["), span["kind"], F.lit("]"))))
        between = F.col("text").substr(done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], between, label).alias("text"))

    wanted = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    safe = F.aggregate(wanted, start, step, lambda done: F.concat(
        done["text"], F.col("text").substr(done["at"] + 1, F.length("text"))))
    return found.withColumn("safe_text", F.when(F.size(wanted) > 0, safe).otherwise(F.col("text")))
