"""Find and remove personal data, and the terms that would give it away.

Identifiers (mail and IP addresses, card and phone numbers) are found by
pattern.  A word can reveal one even after it is gone, when the two keep
appearing in the same documents.  The corpus tells how much: the pointwise
mutual information of word and identifier, as a share of the identifier's own
information.  It is estimated with care: only different documents count as
evidence, and a word must more likely than not come with the identifier.  Words
above one threshold are generalised, above another removed, wherever they stand
in any document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import materialize, read_table

# A match may start where no earlier match could have started, which spares long texts repeated attempts.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TERM = r"[\p{L}\p{M}]+"
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"
# Long texts are searched in pieces that end where no match can go on: after a line break, or a letter and a space.
LONG = 4000
PIECE = r"(?s).{2000}.*?(?:\n|[A-Za-z]\x20|$)|.+$"
KINDS = ("email", "ip", "card", "phone")
SPAN = "array<struct<start:int,end:int,value:string>>"

# Characters on each side of an identifier that tell copies of one passage from different ones.
CONTEXT_CHARS = 80
# Different documents in which a word must meet an identifier before the estimate counts.
LEAST_DOCUMENTS = 3
# The share of a word's documents that hold the identifier is taken at the lower end of its 90% interval.
CAREFUL = 1.645
LEAST_SHARE = 0.5
GENERALISE_FROM = 0.7
REMOVE_FROM = 0.85


def pieces(text: Column) -> Column:
    """The text cut into pieces that no identifier or word crosses; a text that is not long is one piece."""
    return F.when(F.char_length(text) > LONG, F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))).otherwise(F.array(text))


def in_pieces(text: Column, find: Callable[[Column], Column]) -> Column:
    """Spans that ``find`` gives for each piece of a text, with their places in the whole text."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<at:int,piece:string>>").alias("placed"))
    placed = F.aggregate(pieces(text), start, lambda done, piece: F.struct(
        (done["at"] + F.char_length(piece)).alias("at"),
        F.concat(done["placed"], F.array(F.struct(done["at"].alias("at"), piece.alias("piece")))).alias("placed")),
        lambda done: done["placed"])
    long = F.flatten(F.transform(placed, lambda p: F.transform(find(p["piece"]), lambda s: F.struct(
        (s["start"] + p["at"]).alias("start"), (s["end"] + p["at"]).alias("end"), s["value"].alias("value")))))
    return F.when(F.char_length(text) > LONG, long).otherwise(find(text))


def spans(text: Column, pattern: str, valid: Callable[[Column], Column] = lambda m: F.lit(True)) -> Column:
    """Valid matches of a pattern, leftmost and non-overlapping, with positions in code points."""
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    both = F.zip_with(gaps, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                      lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + F.coalesce(F.char_length(x["match"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), end.alias("end"), x["match"].alias("value")))
        return F.struct(end.alias("at"), F.when(x["match"].isNotNull() & valid(x["match"]), F.concat(done["found"], found))
                        .otherwise(done["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))
    return F.aggregate(both, start, step, lambda done: done["found"])


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def identifiers(text: Column) -> dict[str, Column]:
    """The identifier spans of a text (null counts as empty), by kind."""
    text = F.coalesce(text, F.lit(""))
    return {kind: in_pieces(text, lambda piece, kind=kind: piece_identifiers(piece)[kind]) for kind in KINDS}


def piece_identifiers(text: Column) -> dict[str, Column]:
    """The identifier spans of a text that is not long, by kind."""
    none = F.array().cast(SPAN)
    return {
        "email": F.when(F.contains(text, F.lit("@")), spans(text, EMAIL)).otherwise(none),
        "ip": spans(text, IP, lambda m: m.rlike(IP_PARTS)),
        "card": spans(text, CARD, lambda m: F.call_function("luhn_check", digits(m))),
        "phone": F.when(F.contains(text, F.lit("+")), spans(
            text, PHONE, lambda m: F.char_length(digits(m)).between(9, 15))).otherwise(none),
    }


def own_words(text: Column) -> Column:
    """The different words of a text, in lower case, without those inside mail addresses."""
    outside = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, EMAIL, " ")).otherwise(text)
    return F.array_remove(F.array_distinct(F.split(F.lower(outside), r"[^\p{L}\p{M}]+")), "")


def find_identifiers(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, text_key, mentions, words`` for every row: its identifiers with a hash of the text around them.

    ``words`` are the row's different words if it has an identifier.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def surrounded(piece: Column) -> Column:
        def mention(s: Column) -> Column:
            first = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
            around = F.xxhash64(F.substring(piece, first + 1, s["start"] - first),
                                F.substring(piece, s["end"] + 1, F.lit(CONTEXT_CHARS)))
            return F.struct(s["start"].alias("start"), s["end"].alias("end"),
                            F.concat_ws("\n", around, F.lower(s["value"])).alias("value"))
        return F.transform(F.concat(*piece_identifiers(piece).values()), mention)

    mentions = F.transform(in_pieces(text, surrounded), lambda s: F.struct(
        F.substring_index(s["value"], "\n", -1).alias("entity"), F.substring_index(s["value"], "\n", 1).alias("context")))
    found = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"), mentions.alias("mentions"))
    return found.select("id", "text_key", "mentions", F.when(F.size("mentions") > 0, own_words(F.col("text"))).alias("words"))


def revealing_words(docs: DataFrame, found: DataFrame, text_col: str) -> DataFrame:
    """``term, kind``: the words that reveal an identifier, to be ``generalised`` or ``removed``.

    With N rows, an identifier e in n(e) of them and a share p of a word's rows
    that hold e, the disclosure is log(N p / n(e)) / log(N / n(e)): 1 when the
    word never appears without the identifier.  All rows and all their words
    count.  Repetition in one document, or in copies of it, proves nothing.
    """
    row = F.xxhash64("id", "text_key").alias("row")
    mentions = found.select(row, "text_key", F.inline("mentions")).groupBy("row", "text_key", "entity").agg(
        F.min("context").alias("context"))
    # Copies of a text, or of the passage around an identifier, are one document as far as evidence goes.
    different = F.least(F.countDistinct("text_key"), F.countDistinct("context")).alias("documents")
    entities = materialize(mentions.groupBy("entity").agg(F.countDistinct("row").alias("with_entity"), different)
                           .where(F.col("documents") >= LEAST_DOCUMENTS).select("entity", "with_entity"), "repeated-identifiers")
    together = (mentions.join(entities, "entity").join(found.where("words is not null").select(row, "words").distinct(), "row")
                .select("row", "entity", "with_entity", "text_key", "context", F.explode("words").alias("term"))
                .groupBy("entity", "with_entity", "term").agg(F.countDistinct("row").alias("both"), different)
                .where(F.col("documents") >= LEAST_DOCUMENTS))
    terms = docs.select(F.explode(own_words(F.col(text_col))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    rows = F.lit(docs.count())
    return materialize(
        together.join(terms, "term").where(F.col("with_entity") < rows)
        .withColumn("share", careful_share(F.col("both") / F.col("with_term"), F.col("documents")))
        .withColumn("disclosure", 1 + F.log("share") / F.log(rows / F.col("with_entity")))
        .where((F.col("share") >= LEAST_SHARE) & (F.col("disclosure") >= GENERALISE_FROM))
        .groupBy("term").agg(F.max("disclosure").alias("disclosure"))
        .select("term", F.when(F.col("disclosure") >= REMOVE_FROM, "removed").otherwise("generalised").alias("kind")),
        "disclosing-terms")


def careful_share(share: Column, documents: Column) -> Column:
    """Lower end of the Wilson interval of a share that rests on so many different positive documents."""
    n = documents / share
    spread = CAREFUL * F.sqrt(share * (1 - share) / n + CAREFUL ** 2 / (4 * n * n))
    return (share + CAREFUL ** 2 / (2 * n) - spread) / (1 + CAREFUL ** 2 / n)


def rows_with_revealing_words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``held id, held text, held removed, held revealing``: the revealing words of each row that has one."""
    found = materialize(find_identifiers(docs, id_col, text_col), "identifiers")
    keyed = docs.select(F.col(id_col).alias("held id"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("held text"),
                        F.explode(own_words(F.col(text_col))).alias("term"))
    return materialize(
        keyed.join(revealing_words(docs, found, text_col), "term").groupBy("held id", "held text")
        .agg(F.collect_set(F.when(F.col("kind") == "removed", F.col("term"))).alias("held removed"),
             F.collect_set("term").alias("held revealing")), "rows-with-disclosing-terms")


def with_revealing_words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with the ``held`` columns of its revealing words, null in rows without any."""
    held = rows_with_revealing_words(docs, id_col, text_col)
    key = F.xxhash64(F.coalesce(docs[text_col], F.lit("")))
    return docs.join(held, docs[id_col].eqNullSafe(held["held id"]) & (key == held["held text"]), "left")


def word_places(text: Column) -> Column:
    """Spans of the row's revealing words in a text that is not long, outside mail addresses."""
    words = spans(text, TERM, lambda m: F.array_contains("held revealing", F.lower(m)))
    mails = piece_identifiers(text)["email"]
    outside = F.filter(words, lambda s: ~F.exists(mails, lambda m: (m["start"] <= s["start"]) & (s["start"] < m["end"])))
    return F.when(F.col("held revealing").isNull(), F.array().cast(SPAN)).otherwise(outside)


def is_removed(word: Column) -> Column:
    return F.array_contains("held removed", F.lower(word))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id``, the number of identifiers of each kind, and all spans as ``kind:start:end``.

    ``base`` lists the identifiers, ``spans`` also the words that reveal them
    (kinds ``generalised`` and ``removed``).  A null text has none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def listed(found: Column, kind: Callable[[Column], Column]) -> Column:
        return F.transform(found, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"]))

    rows = with_revealing_words(docs.select(id_col, text_col), id_col, text_col)
    found = rows.select(F.col(id_col).alias("id"), *(spots.alias(kind) for kind, spots in identifiers(text).items()),
                        F.transform(in_pieces(text, word_places), lambda s: F.struct(
                            F.when(is_removed(s["value"]), "removed").otherwise("generalised").alias("kind"),
                            s["start"].alias("start"), s["end"].alias("end"))).alias("words"))
    base = F.concat(*(listed(F.col(k), lambda s, k=k: F.lit(k)) for k in KINDS))
    words = listed(F.sort_array("words"), lambda s: s["kind"])
    return found.select("id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS), F.array_join(base, ",").alias("base"),
                        F.array_join(F.concat(base, words), ",").alias("spans"))


def redact(text: Column, found: Column) -> Column:
    """``text`` with every span replaced; ``found`` is an array of ``start, end, mark`` and may overlap."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))

    def step(done: Column, s: Column) -> Column:
        piece = F.concat(done["kept"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), s["mark"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], piece).otherwise(done["kept"]).alias("kept"))

    return F.aggregate(F.sort_array(found), start, step, lambda done: F.concat(
        done["kept"], F.substring(text, done["at"] + 1, F.char_length(text))))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with identifiers replaced by their kind, and revealing words generalised or removed.

    Columns and rows stay as they are otherwise; a null text stays null.
    """
    def marked(found: Column, mark: Callable[[Column], Column]) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), mark(s).alias("mark")))

    def clean(piece: Column) -> Column:
        spots = [marked(found, lambda s, kind=kind: F.lit(f"[{kind.upper()}]")) for kind, found in piece_identifiers(piece).items()]
        words = marked(word_places(piece), lambda s: F.when(is_removed(s["value"]), "").otherwise("[WORD]"))
        return redact(piece, F.concat(*spots, words))

    text = F.array_join(F.transform(pieces(F.col(text_col)), clean), "")
    columns = [F.when(F.col(text_col).isNotNull(), text).alias(c) if c == text_col else F.col(c) for c in docs.columns]
    return with_revealing_words(docs, id_col, text_col).select(*columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    found = personal_data(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), *(f"n_{k}" for k in KINDS), F.sha2("base", 256).alias("base_sha256"),
                        "spans")
