"""Clustering of failure messages that describe the same fault."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.functions.arrays import let
from wipeledger.functions.times import SECONDS_PER_DAY, seconds_between
from wipeledger.functions.values import normalize_failure_message, is_pass
from wipeledger.operators.graphs import connected_components
from wipeledger.operators.joins import join_skewed
from wipeledger.operators.salting import with_group_totals
from wipeledger.operators.sequences import lag_non_null, with_window_measures
from wipeledger.session import materialize
from wipeledger.sources.archive import deduplicate_erasures
from wipeledger.sources.tables import load

STOP_WORD_LANGUAGES = ("english", "french", "german", "spanish")
# Domain stop words that can appear in the message for any fault.
GENERIC_WORDS = ("code", "error", "failed", "failure", "fault", "fehler", "erreur")
# Synonyms for a part or event in English, German, French and Spanish; the first is the canonical term.
SYNONYMS = (
    ("connection", "link", "verbindung", "connexion", "conexión"),
    ("lost", "dropped", "verloren", "perdue", "perdida"),
    ("timeout", "timed", "zeitüberschreitung", "délai", "agotado"),
    ("battery", "akku", "batterie", "batería"),
    ("low", "schwach", "faible", "baja"),
    ("lock", "locked", "sperre", "gesperrt", "verrou", "bloqueo"),
    ("write", "writing", "schreiben", "schreibfehler", "écriture", "escritura"),
    ("restarted", "rebooted", "neustart", "redémarré", "reiniciado"),
    ("stopped", "cancelled", "aborted", "abgebrochen", "annulé", "cancelado"),
    ("port", "anschluss", "puerto"),
)
# Device states that can cause a fault, as a mapping of column to value.
CONTEXTS = {"find_my_iphone": "On", "mdm_status": "Enrolled"}

MIN_SIMILARITY = 0.5
# A message gets a context feature if nearly all its failures have it; it slightly outweighs all terms combined.
MIN_CONTEXT_FAILURES = 5
MIN_CONTEXT_SHARE = 0.9
CONTEXT_WEIGHT = 1.1
MIN_SWITCHES = 5
MIN_LIFT = 5


def group_failure_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failure messages that describe the same fault in different words or languages.

    Messages that differ only in numbers, case or whitespace normalize to one `wording`. Each is linked to the most
    similar higher-frequency message by cosine similarity over TF-IDF terms (synonyms and translations merged) and
    the associated lock or management state. A shared phrase is not enough, and similarity is not applied
    transitively. Two messages are also linked if retries that change message mostly transition from one to the
    other, far more often than chance. A `fault` is named after its most frequent message. One row per `wording`.
    """
    failed = load(spark, data_dir, "erasure_records").filter(
        ~is_pass(F.col("erasure_state"))
    )
    erasures = deduplicate_erasures(
        failed, "failure_message", "system_serial", "erased_at", *CONTEXTS
    )
    normalized = erasures.withColumn(
        "wording", normalize_failure_message(F.col("failure_message"))
    )
    failures = materialize(normalized.dropna(subset=["wording"]))
    context_threshold = F.greatest(
        MIN_CONTEXT_SHARE * F.count("*"), F.lit(MIN_CONTEXT_FAILURES)
    )
    contexts = [
        F.when(F.count_if(F.col(name) == state) >= context_threshold, name)
        for name, state in CONTEXTS.items()
    ]
    messages = materialize(
        failures.groupBy("wording").agg(
            F.min("failure_message").alias("example"),
            F.count("*").alias("failures"),
            F.array_compact(F.array(*contexts)).alias("contexts"),
        )
    )

    components = connected_components(
        _build_similarity_edges(_vectorize_messages(messages))
        .union(_build_retry_edges(failures))
        .toDF("a", "b")
    )
    joined = messages.join(
        components.withColumnRenamed("node", "wording"), "wording", "left"
    )
    members = joined.withColumn("component", F.coalesce("component", "wording"))
    faults = members.groupBy("component").agg(
        F.min_by("wording", F.struct(-F.col("failures"), "wording")).alias("fault"),
        F.count("*").alias("fault_wordings"),
        F.sum("failures").alias("fault_failures"),
    )
    grouped = join_skewed(members, faults, ["component"], spread_by=["wording"])
    return grouped.select(
        "fault", "wording", "example", "failures", "fault_wordings", "fault_failures"
    )


def _vectorize_messages(messages: DataFrame) -> DataFrame:
    """Return an L2-normalized `vector` per message: a map of TF-IDF term weights and context weights."""
    stop_words = [
        word
        for language in STOP_WORD_LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    ignored_words = F.split(F.lit(" ".join([*stop_words, *GENERIC_WORDS])), " ")
    synonym_map = F.str_to_map(
        F.lit(
            ",".join(
                f"{word}:{synonyms[0]}" for synonyms in SYNONYMS for word in synonyms
            )
        )
    )
    words = F.array_except(
        F.regexp_extract_all("wording", F.lit(r"[\p{L}\p{M}]+"), 0), ignored_words
    )
    terms = F.array_distinct(
        F.transform(words, lambda word: F.coalesce(synonym_map[word], word))
    )
    message_terms = messages.withColumn("term", F.explode(terms))
    with_doc_freq = with_group_totals(
        message_terms, "term", F.count("*").alias("uses"), spread_by=["wording"]
    )
    idf = 1 + F.ln((1 + messages.count()) / (1 + F.col("uses")))
    weighted = with_doc_freq.groupBy("wording", "failures", "contexts").agg(
        _l2_normalize(F.map_from_entries(F.collect_list(F.struct("term", idf)))).alias(
            "words"
        )
    )
    contexts = F.map_from_arrays(
        "contexts", F.array_repeat(F.lit(CONTEXT_WEIGHT), F.size("contexts"))
    )
    vector = _l2_normalize(F.map_concat("words", contexts))
    return materialize(weighted.select("wording", "failures", vector.alias("vector")))


def _dot_product(vector: Column, other: Column) -> Column:
    products = F.map_zip_with(
        vector, other, lambda _, left, right: F.zeroifnull(left * right)
    )
    return F.aggregate(F.map_values(products), F.lit(0.0), lambda acc, x: acc + x)


def _l2_normalize(vector: Column) -> Column:
    return let(
        F.sqrt(_dot_product(vector, vector)),
        lambda norm: F.transform_values(vector, lambda _, value: value / norm),
    )


def _build_similarity_edges(vectors: DataFrame) -> DataFrame:
    """Link each message to its most similar leader: a message with no similar higher-frequency message.

    Each message is compared only with the most frequent message for each of its terms, avoiding an all-pairs join.
    """
    message_terms = vectors.withColumn("term", F.explode(F.map_keys("vector")))
    most_frequent = F.min_by(
        F.struct("wording", "vector"), F.struct(-F.col("failures"), "wording")
    ).alias("other")
    candidate_pairs = with_group_totals(
        message_terms, "term", most_frequent, spread_by=["wording"]
    ).filter("wording != other.wording")
    similarity = F.round(_dot_product(F.col("vector"), F.col("other.vector")), 9).alias(
        "similarity"
    )
    scored = candidate_pairs.select(
        "wording", F.col("other.wording").alias("leader"), similarity
    )
    similar_pairs = materialize(scored.filter(F.col("similarity") >= MIN_SIMILARITY))
    non_leaders = similar_pairs.select(F.col("wording").alias("leader")).distinct()
    leader_pairs = join_skewed(
        similar_pairs, non_leaders, ["leader"], "anti", spread_by=["wording"]
    )
    return leader_pairs.groupBy("wording").agg(
        F.max_by("leader", F.struct("similarity", "leader"))
    )


def _build_retry_edges(failures: DataFrame) -> DataFrame:
    """Link each message to the one that usually replaces it when a device fails again within a day."""
    attempts = failures.dropna(subset=["system_serial", "erased_at"]).drop(
        "failure_message", *CONTEXTS
    )
    previous = lag_non_null(F.struct("wording", "erased_at"))
    retries = with_window_measures(
        attempts, ["system_serial"], ["erased_at", "record_id"], before=previous
    )
    within_one_day = (
        seconds_between(F.col("before.erased_at"), F.col("erased_at"))
        <= SECONDS_PER_DAY
    )
    changed_retries = retries.filter(
        within_one_day & (F.col("before.wording") != F.col("wording"))
    )
    transitions = materialize(
        changed_retries.groupBy(
            F.col("before.wording").alias("earlier"), "wording"
        ).count()
    )

    count = F.col("count")
    outgoing = transitions.groupBy("earlier").agg(
        F.max(F.struct(count, "wording")).alias("usual"),
        F.sum(count).alias("switches_away"),
    )
    incoming = transitions.groupBy("wording").agg(
        F.sum(count).alias("switches_towards")
    )
    top_transitions = outgoing.select(
        "earlier",
        "usual.*",
        (F.col("usual.count") / F.col("switches_away")).alias("share"),
    )
    majority_transitions = top_transitions.filter(
        (count >= MIN_SWITCHES) & (F.col("share") > 0.5)
    ).join(incoming, "wording")
    baseline_share = F.col("switches_towards") / transitions.agg(F.sum(count)).scalar()
    return majority_transitions.filter(
        F.col("share") >= MIN_LIFT * baseline_share
    ).select("earlier", "wording")
