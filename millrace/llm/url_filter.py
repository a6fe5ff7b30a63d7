"""URL-based page filtering: explicit rules take precedence, with a classifier as the fallback.

Host names often concatenate words, as in ``freecasinobets``. The Viterbi algorithm finds the most likely segmentation
under a unigram model trained on the pages' own text. Multinomial naive Bayes then scores the host and path tokens.
Both models grow with the input, so they are kept as DataFrames and joined to the URLs.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.arrays import chunks
from millrace.llm.corpus import Columns, map_chunks, temp_column_name
from millrace.session import (
    Materializer,
    materialize,
    create_small_dataframe,
    working_tables,
)

# Keywords for the gambling, adult, pharmacy, advertising and spam sites to exclude from a training corpus.
UNWANTED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "gambling",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "porn",
    "slots",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

URL_PATTERN = r"://([^/?#]*)([^?#]*)"
MARKUP_PATTERN = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<[^>]*>"
LETTERS_PATTERN = "[a-z]+"
# Translation table that lowercases ASCII letters and replaces all other ASCII characters with spaces.
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()
MAX_WORD_LENGTH = 24
COUNT_CHUNK_SIZE = 1 << 23
VERDICT_COLUMNS = ["rule", "verdict"]

# A numeric value per word: either an explicit mapping or a learned DataFrame with ``word`` and ``value`` columns.
WordValues = Mapping[str, float] | DataFrame


@dataclass(frozen=True)
class Lexicon:
    """A unigram model: the negative log probability of each known word and of an out-of-vocabulary word."""

    costs: WordValues
    unknown_cost: float

    def segment(self, name: str) -> list[str]:
        """Split ``name`` into its most likely words. Out-of-vocabulary words incur an extra per-letter penalty."""
        substrings = (
            name[start : start + size]
            for start in range(len(name))
            for size in range(1, MAX_WORD_LENGTH + 1)
        )
        costs = _look_up_values(self.costs, substrings)

        def get_cost(word: str) -> float:
            return costs.get(word) or self.unknown_cost + len(word) * math.log(26)

        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            starts = range(max(0, end - MAX_WORD_LENGTH), end)
            best.append(
                min(
                    (best[start][0] + get_cost(name[start:end]), start)
                    for start in starts
                )
            )
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        return words[::-1]


@dataclass(frozen=True)
class UrlModel:
    """A naive Bayes model: the prior log odds of blocking and the log-likelihood ratio of each known token."""

    prior: float
    evidence: WordValues

    def score(self, tokens: Iterable[str]) -> float:
        """Return the log odds that a URL with these tokens should be blocked."""
        tokens = list(tokens)
        log_ratios = _look_up_values(self.evidence, tokens)
        return self.prior + sum(log_ratios.get(token, 0.0) for token in tokens)


def learn_lexicon(
    pages: DataFrame, *, known_words: Sequence[str] = UNWANTED_WORDS
) -> Lexicon:
    """Build a unigram model from the ASCII words in the visible text of each page's ``html``.

    Each of ``known_words`` is given at least the mean word count. Null pages are skipped.
    """

    def count_words(chunk: pa.RecordBatch) -> Columns:
        visible_text = pc.replace_substring_regex(
            chunk["text"], MARKUP_PATTERN, " "
        ).cast(pa.binary())
        cleaned_text = pa.array(
            [page.translate(LETTERS_ONLY) for page in visible_text.to_pylist()],
            pa.string(),
        )
        words, counts = (
            pc.ascii_split_whitespace(cleaned_text).values.value_counts().flatten()
        )
        is_valid = pc.and_(
            pc.ascii_is_alpha(words),
            pc.less_equal(pc.binary_length(words), MAX_WORD_LENGTH),
        )
        return {"word": words.filter(is_valid), "uses": counts.filter(is_valid)}

    texts = pages.filter("html IS NOT NULL").select(
        F.make_valid_utf8("html").alias("text")
    )
    counts = map_chunks(
        texts,
        count_words,
        "word string, uses long",
        partial(chunks, size=COUNT_CHUNK_SIZE),
    )
    with working_tables(pages.sparkSession, "word-counts") as store:
        word_counts = store(counts.groupBy("word").agg(F.sum("uses").alias("uses")))
        token_count, vocab_size = word_counts.agg(F.sum("uses"), F.count("*")).first()
        mean_count = token_count / vocab_size if vocab_size else 1.0
        observed_counts = _look_up_values(
            word_counts.withColumnRenamed("uses", "value"), known_words
        )
        boosted_counts = {
            word: float(max(observed_counts.get(word, 0), mean_count))
            for word in known_words
        }
        total = (
            (token_count or 0)
            - sum(observed_counts.values())
            + sum(boosted_counts.values())
            + 1
        )
        adjusted_counts = word_counts.filter(
            ~F.col("word").isin(list(known_words))
        ).union(_to_dataframe(pages.sparkSession, boosted_counts))
        costs = adjusted_counts.select(
            "word", F.log(total / F.col("uses")).alias("value")
        )
        return Lexicon(materialize(costs, "lexicon"), math.log(total))


def segment_urls(pages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Parse ``url`` to add or replace the ``host`` and ``path`` columns and their combined ``tokens``.

    The host follows the first ``://`` and has A-Z lowercased. The path excludes any query or fragment. Both are empty
    if the URL is null or has no ``://``. Other columns are preserved.
    """
    url = F.make_valid_utf8(F.coalesce("url", F.lit("")))
    host = F.translate(
        F.regexp_extract(url, URL_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed = pages.withColumns(
        {"host": host, "path": F.regexp_extract(url, URL_PATTERN, 2)}
    )
    names = F.regexp_extract_all(
        F.lower(F.concat("host", "path")), F.lit(LETTERS_PATTERN), 0
    )
    with working_tables(pages.sparkSession, "url-names") as store:
        segmented = _segment_names(
            parsed.select(F.explode(names).alias("name")).distinct(), lexicon, store
        )
        return _with_word_values(parsed, "tokens", names, segmented, F.flatten)


def contains_any_token(words: Sequence[str] = UNWANTED_WORDS) -> Column:
    """Check whether ``tokens`` contains any of ``words``: a weak label for :func:`fit_url_model` on unlabelled pages."""
    return F.arrays_overlap("tokens", F.lit(list(words)).cast("array<string>"))


def fit_url_model(segmented: DataFrame, is_unwanted: Column) -> UrlModel:
    """Fit a naive Bayes model on the per-class token counts of the output of :func:`segment_urls`.

    Rows where ``is_unwanted`` is null are ignored. If there are no unwanted rows, the model blocks nothing.
    """
    labelled = segmented.select(is_unwanted.alias("unwanted"), "tokens").dropna()
    # Append an empty sentinel token to each page to count pages per class in the same pass.
    tokens = labelled.select(
        "unwanted", F.explode(F.array_append("tokens", "")).alias("token")
    )
    counts = tokens.groupBy("token").agg(
        F.count_if("unwanted").alias("bad"), F.count("*").alias("uses")
    )
    with working_tables(segmented.sparkSession, "token-counts") as store:
        counts = store(counts.withColumn("good", F.col("uses") - F.col("bad")))
        is_token = F.col("token") != ""
        class_totals = {
            row[0]: row[1:]
            for row in counts.groupBy(is_token).sum("bad", "good").collect()
        }
        bad_pages, good_pages = class_totals.get(False, (0, 0))
        prior = math.log((bad_pages + 0.5) / (good_pages + 1))
        if not bad_pages or not good_pages or True not in class_totals:
            return UrlModel(prior, {})

        # Smooth each class in proportion to its size. Add-one smoothing would make every rare token look unwanted.
        bad_total, good_total = (total + 1 for total in class_totals[True])
        smoothing = 2 / (bad_total + good_total)
        likelihood_ratio = (F.col("bad") / bad_total + smoothing) / (
            F.col("good") / good_total + smoothing
        )
        log_ratios = counts.filter(is_token).select(
            F.col("token").alias("word"), F.log(likelihood_ratio).alias("value")
        )
        return UrlModel(prior, materialize(log_ratios, "url-model"))


def classify_urls(
    segmented: DataFrame, rules: Mapping[str, str], model: UrlModel
) -> DataFrame:
    """Add or replace ``rule``, ``verdict`` and the model's ``log_odds`` on the output of :func:`segment_urls`.

    ``rules`` maps a host and path prefix, such as ``example.org/en/``, to ``allow`` or ``block``. A rule matches URLs
    with that prefix on its host or any subdomain. The longest match wins, with ties broken by the longer host. If no
    rule matches, ``rule`` is null and the verdict is ``block`` when the log odds are above 0.

    Rows are classified independently, regardless of id, and URLs are never truncated. An empty URL matches no rule and
    gets the prior. Other columns are preserved, and empty input gives an empty result.
    """
    find_rule = _build_rule_matcher(rules)

    def classify_batch(
        hosts: pa.Array, paths: pa.Array, log_odds: pa.Array
    ) -> pa.Array:
        matched_rules = list(map(find_rule, hosts.to_pylist(), paths.to_pylist()))
        rule_verdicts = pa.array(map(rules.get, matched_rules), pa.string())
        verdicts = pc.coalesce(
            rule_verdicts, pc.if_else(pc.greater(log_odds, 0), "block", "allow")
        )
        return pa.StructArray.from_arrays(
            [pa.array(matched_rules, pa.string()), verdicts], VERDICT_COLUMNS
        )

    def compute_log_odds(log_ratios: Column) -> Column:
        return model.prior + F.aggregate(log_ratios, F.lit(0.0), lambda acc, x: acc + x)

    scored = _with_word_values(
        segmented, "log_odds", F.col("tokens"), model.evidence, compute_log_odds
    )
    classification = F.arrow_udf(classify_batch, "rule string, verdict string")(
        "host", "path", "log_odds"
    )
    return scored.withColumns({name: classification[name] for name in VERDICT_COLUMNS})


def _to_dataframe(spark: SparkSession, values: WordValues) -> DataFrame:
    return (
        create_small_dataframe(spark, values.items(), "word string, value double")
        if isinstance(values, Mapping)
        else values
    )


def _look_up_values(values: WordValues, words: Iterable[str]) -> Mapping[str, float]:
    """Look up values for a small set of words. For a DataFrame, only the matching rows are collected."""
    if isinstance(values, Mapping):
        return values
    return dict(
        values.filter(F.col("word").isin(list(words))).select("word", "value").collect()
    )


def _segment_names(
    names: DataFrame, lexicon: Lexicon, store: Materializer
) -> DataFrame:
    """Return each ``name`` as ``word``, with its most likely segmentation as ``value``.

    Segmenting a name only requires the costs of its substrings, so only those are joined to it.
    """
    unknown_cost = lexicon.unknown_cost

    def segment_batch(batch_names: pa.Array, costs: pa.Array) -> pa.Array:
        lexicons = (
            Lexicon(dict(row_costs.as_py() or ()), unknown_cost) for row_costs in costs
        )
        return pa.array(
            map(Lexicon.segment, lexicons, batch_names.to_pylist()),
            pa.list_(pa.string()),
        )

    names_with_id = store(names.withColumn("number", F.monotonically_increasing_id()))
    starts = names_with_id.selectExpr(
        "*", "explode(sequence(1, length(name))) AS start"
    )
    windows = starts.selectExpr(
        "number", f"substr(name, start, {MAX_WORD_LENGTH}) AS ahead"
    )
    with_sizes = windows.selectExpr("*", "explode(sequence(1, length(ahead))) AS size")
    substrings = with_sizes.selectExpr("number", "left(ahead, size) AS word")
    matches_by_id = substrings.join(
        _to_dataframe(names.sparkSession, lexicon.costs), "word"
    ).groupBy("number")
    costs = matches_by_id.agg(
        F.map_from_entries(F.collect_set(F.struct("word", "value"))).alias("costs")
    )
    words = F.arrow_udf(segment_batch, "array<string>")("name", "costs")
    return store(
        names_with_id.join(costs, "number", "left").select(
            F.col("name").alias("word"), words.alias("value")
        )
    )


def _with_word_values(
    rows: DataFrame,
    output_col: str,
    words: Column,
    values: WordValues,
    combine: Callable[[Column], Column],
) -> DataFrame:
    """Add or replace ``output_col`` by applying ``combine`` to the values of each row's ``words``, in word order.

    Words without a value are skipped. Word lists are deduplicated before the lookup, and a digest is used as the join
    key to keep the exploded rows small.
    """
    key_col = temp_column_name()
    values_col = temp_column_name()
    digest = F.unhex(F.sha2(F.to_json(words), 256))
    word_lists = rows.select(digest.alias(key_col), words.alias("words")).distinct()
    exploded = word_lists.select(key_col, F.posexplode("words").alias("at", "word"))
    matched = exploded.join(_to_dataframe(rows.sparkSession, values), "word")
    ordered_values = F.sort_array(F.collect_list(F.struct("at", "value")))["value"]
    lookup = materialize(
        matched.groupBy(key_col).agg(ordered_values.alias(values_col)),
        f"url-{output_col}",
    )
    joined = rows.join(lookup, digest == F.col(key_col), "left")
    return joined.withColumn(
        output_col, combine(F.coalesce(values_col, F.array()))
    ).drop(key_col, values_col)


def _build_rule_matcher(rules: Mapping[str, str]) -> Callable[[str, str], str | None]:
    if any(
        "/" not in rule or verdict not in ("allow", "block")
        for rule, verdict in rules.items()
    ):
        raise ValueError(
            "a rule is a host with a path, and its verdict is allow or block"
        )
    paths_by_host: dict[str, list[str]] = {}
    for rule in rules:
        paths_by_host.setdefault(rule[: rule.index("/")], []).append(
            rule[rule.index("/") :]
        )
    max_labels = max((host.count(".") + 1 for host in paths_by_host), default=0)

    def find_rule(host: str, path: str) -> str | None:
        labels = host.split(".")[-max_labels:]
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        matches = (
            domain + prefix
            for domain in domains
            for prefix in paths_by_host.get(domain, ())
            if path.startswith(prefix)
        )
        return max(matches, key=len, default=None)

    return find_rule
