"""Question routing, fact context and prompt assembly for the chat assistant,
run as jobs over whole tables of questions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.columns import fmt_num, fmt_signed

# Topic -> lower-case keywords that route a question to it.
TOPIC_KEYWORDS = {
    "signals": ("signal",),
    "rates": ("rate", "fed"),
    "volatility": ("volatil",),
    "cpi": ("cpi", "inflation"),
    "gdp": ("gdp",),
    "housing": ("housing",),
    "sentiment": ("sentiment",),
    "breakeven": ("breakeven",),
    "curve": ("curve", "yield"),
}


def substring_matches(texts: DataFrame, text_col: str, keys: DataFrame,
                      key_col: str, lengths: Sequence[int]) -> DataFrame:
    """Rows of ``texts`` joined to every key that occurs in the text as a
    substring (exact, case as given).

    Each text is expanded into its distinct substrings of the key lengths
    in ``lengths`` and equi-joined to the keys, so the cost grows with text
    length, not with texts x keys as a nested-loop ``contains`` would.
    """
    t = F.col(text_col)

    def grams_of(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(t) - n + 1)
        return F.when(F.length(t) >= n, F.transform(starts, lambda i: F.substring(t, i, n))) \
                .otherwise(F.array().cast("array<string>"))

    grams = F.flatten(F.array(*[grams_of(n) for n in sorted(set(lengths)) if n > 0]))
    exploded = texts.withColumn("__gram", F.explode(F.array_distinct(grams)))
    return exploded.join(keys.withColumnRenamed(key_col, "__gram"), "__gram", "inner").drop("__gram")


def user_questions(turns: DataFrame) -> DataFrame:
    """User turns with their lower-cased text."""
    return (turns.where(F.col("role") == "user")
                 .select("conv_id", "turn", "text", F.lower("text").alias("q")))


def ticker_keys(master: DataFrame) -> DataFrame:
    """Lower-cased match keys per ticker: the symbol and the first word of
    the company name."""
    first_word = F.lower(F.split(F.trim("company_name"), r"\s+").getItem(0))
    keys = master.select("ticker", F.explode(F.array(F.lower("ticker"), first_word)).alias("key"))
    return keys.where(F.col("key").isNotNull() & (F.col("key") != "")).distinct()


def route_questions(turns: DataFrame, master: DataFrame,
                    topics: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS,
                    key_lengths: Sequence[int] | None = None) -> DataFrame:
    """One row per distinct (conv_id, turn, kind, tag) a question mentions:
    tickers by symbol or company name, topics by keyword."""
    qs = user_questions(turns)
    keys = ticker_keys(master)
    if key_lengths is None:
        # The distinct key lengths: a handful of small integers.
        key_lengths = [r[0] for r in keys.select(F.length("key")).distinct().collect()]
    tick = (substring_matches(qs, "q", keys, "key", key_lengths)
            .select("conv_id", "turn", F.lit("ticker").alias("kind"), F.col("ticker").alias("tag")))
    kw = qs.sparkSession.createDataFrame(
        [(topic, word) for topic, words in topics.items() for word in words], "tag string, kw string")
    # The keyword table has a fixed dozen rows; matching it is a broadcast
    # nested loop over each question, bounded by the keyword count.
    top = (qs.join(F.broadcast(kw), F.col("q").contains(F.col("kw")), "inner")
             .select("conv_id", "turn", F.lit("topic").alias("kind"), "tag"))
    return tick.unionByName(top).distinct()


def ticker_facts(changes: DataFrame, narratives: DataFrame, names: DataFrame) -> DataFrame:
    """Facts per ticker (tag, ord, line): the last close with its change, and
    everything that its newest filing summary says."""
    day = lambda c: F.coalesce(F.date_format(c, "d MMMM yyyy"), F.lit("an unknown day"))
    said = lambda c: F.coalesce(F.nullif(F.trim(F.col(c)), F.lit("")), F.lit("nothing stated"))
    price = changes.join(names.select("ticker", "company_name"), "ticker", "left").select(
        F.col("ticker").alias("tag"), F.lit(0).alias("ord"),
        F.concat(F.lit("["), F.col("ticker"), F.lit("] "),
                 F.coalesce(F.trim("company_name"), F.col("ticker")), F.lit(" closed at "),
                 fmt_num("close_price", 2), F.lit(" dollars on "), day("date"),
                 F.lit(", a move of "), fmt_signed("change_pct", 2),
                 F.lit(" percent from the close before")).alias("line"))
    w = Window.partitionBy("ticker").orderBy(F.col("filing_date").desc_nulls_last(),
                                             F.col("accession_number").desc())
    newest = narratives.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
    filing = newest.select(
        F.col("ticker").alias("tag"), F.lit(1).alias("ord"),
        F.concat(F.lit("["), F.col("ticker"), F.lit("] "), F.coalesce("form_type", F.lit("report")),
                 F.lit(" of "), day("filing_date"), F.lit("; management sounds "),
                 said("management_tone"), F.lit("; revenue: "), said("revenue_narrative"),
                 F.lit("; guidance: "), said("guidance_narrative"), F.lit("; risks: "),
                 said("risk_narrative")).alias("line"))
    return price.unionByName(filing).withColumn("kind", F.lit("ticker"))


def question_context(routes: DataFrame, facts: DataFrame) -> DataFrame:
    """Per routed question, its fact lines in order (tickers first, then
    topics) joined into one context text. A question's lines are bounded by
    the tags it mentions, so they are gathered per question."""
    kind_ord = F.when(F.col("kind") == "ticker", F.lit(0)).otherwise(F.lit(1))
    lines = routes.join(facts, ["kind", "tag"], "inner").select(
        "conv_id", "turn", F.struct(kind_ord.alias("k"), F.col("tag"), F.col("ord"),
                                    F.col("line")).alias("__l"))
    g = lines.groupBy("conv_id", "turn").agg(F.array_sort(F.collect_list("__l")).alias("__ls"))
    return g.select("conv_id", "turn",
                    F.array_join(F.transform("__ls", lambda s: s["line"]), "\n").alias("context"),
                    F.size("__ls").alias("facts"))


# How to answer each kind of reader.
PREAMBLES = {
    "beginner": "Explain every term. Keep to everyday words and one idea per sentence.",
    "intermediate": "Name the figures behind each statement and say what moved them.",
    "expert": "State figures, dates and spreads only; skip definitions.",
}
GROUND_RULE = "Rely on the facts listed below and say so when they do not settle the question."
HISTORY_TURNS = 6


def chat_prompts(turns: DataFrame, contexts: DataFrame, level: str = "intermediate") -> DataFrame:
    """One prompt per user question: how to answer, the facts for the
    question, and the last six messages in full, the question last. The
    history is a per-conversation frame of six rows."""
    msgs = turns.where(F.col("role").isin("user", "assistant"))
    w = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(-(HISTORY_TURNS - 1), 0)
    line = F.concat(F.lit("<"), F.col("role"), F.lit("> "), F.coalesce("text", F.lit("")))
    hist = msgs.withColumn("__h", F.collect_list(F.struct("turn", line.alias("l"))).over(w))
    qs = hist.where(F.col("role") == "user").join(contexts.select("conv_id", "turn", "context"),
                                                  ["conv_id", "turn"], "left")
    history = F.array_join(F.transform(F.array_sort("__h"), lambda s: s["l"]), "\n")
    facts = F.coalesce(F.nullif(F.col("context"), F.lit("")), F.lit("(none)"))
    prompt = F.concat_ws("\n", F.lit(PREAMBLES[level]), F.lit(GROUND_RULE), F.lit("FACTS"), facts,
                         F.lit("DIALOGUE"), history)
    return qs.select("conv_id", "turn", F.lit(level).alias("level"), prompt.alias("prompt"))


# Briefings: how many signals each takes and what to write from them.
BRIEFINGS = {
    "news": (6, "Turn each dated item into a headline of at most fifteen words that keeps its "
                "figure. Order them by size of the move."),
    "story": (3, "Connect the dated items in three sentences that a reader without market "
                 "knowledge can follow. Mention each item once."),
}


def signal_briefings(feed: DataFrame, kinds: Mapping[str, tuple[int, str]] = BRIEFINGS) -> DataFrame:
    """Briefing prompts from the top signals (newest, then most salient):
    one dated bullet per signal. An empty feed gives no rows."""
    top_n = max(n for n, _ in kinds.values())
    order = [F.col("date").desc(), F.abs("salience_score").desc(), F.col("signal_type"),
             F.col("entity"), F.col("summary")]
    top = feed.withColumn("rank", F.row_number().over(Window.orderBy(*order))).where(
        F.col("rank") <= top_n)
    bullet = F.concat(F.lit("- "), F.coalesce(F.date_format("date", "yyyy-MM-dd"),
                                               F.lit("unknown date")), F.lit(": "), F.col("summary"))
    spec = feed.sparkSession.createDataFrame(
        [(k, n, text) for k, (n, text) in kinds.items()], "kind string, n int, instruction string")
    rows = top.select("rank", bullet.alias("bullet")).join(
        F.broadcast(spec), F.col("rank") <= F.col("n"), "inner")
    g = rows.groupBy("kind", "instruction").agg(
        F.array_sort(F.collect_list(F.struct("rank", "bullet"))).alias("__b"))
    bullets = F.array_join(F.transform("__b", lambda s: s["bullet"]), "\n")
    return g.select("kind", F.size("__b").alias("signals"),
                    F.concat(F.col("instruction"), F.lit("\n\n"), bullets).alias("prompt"))
