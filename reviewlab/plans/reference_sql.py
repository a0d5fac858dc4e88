"""DuckDB statements that state what the text, feature and Naive Bayes queries return.

Each constant is one SQL statement over the review tables, registered as
views under their own names. Tests compare the Spark queries with them; they
are a second, independent statement of the semantics, not part of any job.
"""

from __future__ import annotations

# Spark's default English stop-word list (StopWordsRemover, "english"), 181 words in its order.
SPARK_ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers "
    "herself it its itself they them their theirs themselves what which who whom this that these those am is "
    "are was were be been being have has had having do does did doing a an the and but if or because as until "
    "while of at by for with about against between into through during before after above below to from up "
    "down in out on off over under again further then once here there when where why how all any both each few "
    "more most other some such no nor not only own same so than too very s t can will just don should now i'll "
    "you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're "
    "they're i've we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't "
    "won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's "
    "there's what's when's where's who's why's would"
).split(" ")


def _sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


STOPS = _sql_list(SPARK_ENGLISH_STOP_WORDS)
# Spark lowercases capital dotted I to "i" plus a combining dot; DuckDB to "i".
_LOWER = "lower(replace({x}, 'İ', 'i' || chr(775)))"
# Deletes the 32 ASCII punctuation characters: ranges ! to /, : to @, [ to ` and { to ~.
CLEAN = "regexp_replace(" + _LOWER + ", '[!-/:-@\\x5B-\\x60{{-~]', '', 'g')"
WHITE_SPACE_RUN = ("'[\\t\\n\\x0B\\f\\r \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}"
                   "\\x{{202F}}\\x{{205F}}\\x{{3000}}]+'")
ASCII_SEPARATORS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def clean(x: str) -> str:
    return CLEAN.format(x=x)


def tokens(x: str) -> str:
    """Stop-word-free space-split tokens of cleaned text, null as ''."""
    return (f"list_filter(string_split({clean(f'coalesce({x}, {chr(39)}{chr(39)})')}, ' '), "
            f"lambda t: t <> '' AND NOT list_contains({STOPS}, lower(t)))")


def sentiment(x: str) -> str:
    return f"CASE WHEN {x} IN ('1', '2', '3') THEN '0' WHEN {x} IN ('4', '5') THEN '1' ELSE {x} END"


def bucket(x: str) -> str:
    return f"(('0x' || substr(md5('100:' || CAST({x} AS VARCHAR)), 1, 8))::BIGINT % 10)::INTEGER"


VALID = "rating IN ('1', '2', '3', '4', '5')"
CURRENT_RATED = ("SELECT * FROM rated_reviews "
                 "QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY crawled_at DESC) = 1")
TRAINING_DOCS = (f"SELECT review_id, rating, text, {sentiment('rating')} AS label, {tokens('text')} AS tokens, "
                 f"{bucket('review_id')} AS bucket FROM ({CURRENT_RATED}) WHERE {VALID}")

CLEANED_TEXT = f"SELECT review_id, crawled_at, {clean('text')} AS cleaned FROM rated_reviews"

COLLAPSED_TEXT = (f"SELECT review_id, crawled_at, trim(regexp_replace(text, {WHITE_SPACE_RUN.format()}, ' ', 'g'), ' ') "
                  "AS collapsed FROM rated_reviews")

SPACE_SPLIT_TOKENS = f"SELECT review_id, crawled_at, string_split({clean('text')}, ' ') AS tokens FROM rated_reviews"

_C = clean("coalesce(text, '')")
_WS_TOKENS = (f"CASE WHEN {_C} = '' THEN [''] WHEN rtrim({_C}, {ASCII_SEPARATORS}) = '' THEN []::VARCHAR[] "
              f"ELSE regexp_split_to_array(rtrim({_C}, {ASCII_SEPARATORS}), '[ \\t\\n\\x0B\\f\\r]') END")
WHITESPACE_TOKENS = f"SELECT review_id, crawled_at, {_WS_TOKENS} AS tokens FROM rated_reviews"
WHITESPACE_TOKEN_COUNTS = (f"SELECT review_id, crawled_at, CAST(len({_WS_TOKENS}) AS INTEGER) AS n_tokens "
                           "FROM rated_reviews")

BINARIZED_RATINGS = f"SELECT review_id, crawled_at, rating, {sentiment('rating')} AS sentiment FROM rated_reviews"

UNRATED_WITHOUT_STOP_WORDS = f"SELECT review_id, {tokens('text')} AS filtered FROM unrated_reviews"

UNRATED_WITHOUT_MERGED_STOP_WORDS = (
    "WITH extra AS (SELECT coalesce(list(lower(word)), []) AS words FROM stop_words "
    "WHERE list_name = 'extra_en' AND word IS NOT NULL) "
    f"SELECT review_id, list_filter({tokens('text')}, lambda t: NOT list_contains(extra.words, lower(t))) "
    "AS filtered FROM unrated_reviews, extra")

MERGED_STOP_LIST = (
    f"WITH w AS (SELECT unnest({STOPS}) AS word, true AS is_default "
    "UNION ALL SELECT word, false FROM stop_words WHERE list_name = 'extra_en' AND word IS NOT NULL "
    "UNION ALL SELECT '', false) "
    "SELECT lower(word) AS word, CASE WHEN bool_or(is_default) THEN 'default' ELSE 'extra' END AS source "
    "FROM w GROUP BY lower(word)")

PREPARED_LABELED = (f"SELECT review_id, {tokens('text')} AS tokens, {sentiment('rating')} AS sentiment "
                    f"FROM ({CURRENT_RATED})")

PREPARED_UNLABELED = f"SELECT review_id, text, {tokens('text')} AS tokens FROM unrated_reviews"

LABEL_INDEXES = (
    f"WITH d AS ({TRAINING_DOCS}), l AS ("
    "SELECT 'sentiment' AS label_set, label, count(*) AS n_rows FROM d GROUP BY label "
    "UNION ALL SELECT 'stars', rating, count(*) FROM d GROUP BY rating) "
    "SELECT label_set, label, CAST(row_number() OVER (PARTITION BY label_set ORDER BY n_rows DESC, label) - 1 "
    "AS INTEGER) AS label_index, n_rows FROM l")


def _vocab(docs: str, size: int, min_df: int) -> str:
    return (f"SELECT term, CAST(row_number() OVER (ORDER BY total_count DESC, term) - 1 AS INTEGER) AS rank, "
            f"doc_freq, total_count FROM (SELECT term, count(DISTINCT review_id) AS doc_freq, "
            f"count(*) AS total_count FROM (SELECT review_id, unnest(tokens) AS term FROM {docs}) GROUP BY term) "
            f"WHERE doc_freq >= {min_df} QUALIFY rank < {size}")


RECIPE_VOCABULARIES = (
    f"WITH d AS ({TRAINING_DOCS}) "
    f"SELECT 'lr_nb' AS setting, rank, term, doc_freq, total_count FROM ({_vocab('d', 10000, 5)}) "
    f"UNION ALL SELECT 'rf', rank, term, doc_freq, total_count FROM ({_vocab('d', 200, 7)})")

VOCABULARY_COUNTS = (
    f"WITH d AS ({TRAINING_DOCS}), v AS ({_vocab('d', 10000, 5)}) "
    "SELECT review_id, term, rank AS term_index, count(*) AS tf "
    "FROM (SELECT review_id, unnest(tokens) AS term FROM d) JOIN v USING (term) GROUP BY review_id, term, rank")

CATEGORICAL_COUNT_SLOTS = (
    f"WITH d AS ({TRAINING_DOCS}), v AS ({_vocab('d', 200, 7)}), "
    "c AS (SELECT review_id, term, count(*) AS tf FROM (SELECT review_id, unnest(tokens) AS term FROM d) "
    "JOIN v USING (term) GROUP BY review_id, term), "
    "vals AS (SELECT DISTINCT term, CAST(tf AS DOUBLE) AS value FROM c "
    "UNION SELECT v.term, 0.0 FROM v WHERE (SELECT count(*) FROM c WHERE c.term = v.term) < (SELECT count(*) FROM d)), "
    "n AS (SELECT term, count(*) AS n_values FROM vals GROUP BY term) "
    "SELECT v.rank AS term_index, v.term, "
    "CASE WHEN n.n_values <= 4 THEN vals.value END AS value, "
    "CASE WHEN n.n_values <= 4 THEN CAST(row_number() OVER (PARTITION BY v.term ORDER BY vals.value) - 1 AS INTEGER) "
    "END AS category "
    "FROM v JOIN vals USING (term) JOIN n USING (term) "
    "QUALIFY n.n_values <= 4 OR row_number() OVER (PARTITION BY v.term ORDER BY vals.value) = 1")

SPLIT_BUCKETS = (f"SELECT review_id, {bucket('review_id')} AS bucket, {bucket('review_id')} = 9 AS test_10, "
                 f"{bucket('review_id')} >= 7 AS test_30 FROM ({CURRENT_RATED}) WHERE {VALID}")

TEXT_SPLIT_BUCKETS = (f"SELECT review_id, {bucket("coalesce(text, '')")} AS bucket "
                      f"FROM ({CURRENT_RATED}) WHERE {VALID}")

LEAKING_TEXTS = (
    f"SELECT text, count(*) FILTER (WHERE {bucket('review_id')} <> 9) AS n_train, "
    f"count(*) FILTER (WHERE {bucket('review_id')} = 9) AS n_test "
    f"FROM ({CURRENT_RATED}) WHERE {VALID} AND text IS NOT NULL GROUP BY text "
    "HAVING n_train > 0 AND n_test > 0")

VERSION_STATUSES = (
    "SELECT DISTINCT review_id, crawled_at, CASE "
    "WHEN crawled_at < max(crawled_at) OVER (PARTITION BY review_id) THEN 'superseded' "
    f"WHEN rating IS NULL OR NOT ({VALID}) THEN 'bad_rating' ELSE 'accepted' END AS status FROM rated_reviews")

CURATED_RATED = ("SELECT review_id, restaurant_id, user_id, rating, text, posted_at, crawled_at "
                 f"FROM ({CURRENT_RATED})")

FREQUENT_TERMS = (
    f"WITH t AS (SELECT unnest({tokens('text')}) AS term FROM ({CURRENT_RATED}) "
    f"UNION ALL SELECT unnest({tokens('text')}) FROM unrated_reviews) "
    "SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, term) AS INTEGER) AS rank, term, "
    "CAST(count(*) AS DOUBLE) AS approx_count FROM t GROUP BY term QUALIFY rank <= 100")


# ---------------------------------------------------------------- Naive Bayes

def _nb_model(train: str) -> str:
    """CTEs ``vocab``, ``theta(label, term, ll)`` and ``prior(label, lp)`` of NB fitted on ``train``."""
    return (
        f"tr AS ({train}), vocab AS ({_vocab('tr', 10000, 5)}), "
        "occ AS (SELECT label, unnest(tokens) AS term FROM tr), "
        "cnt AS (SELECT label, term, count(*) AS c FROM occ JOIN vocab USING (term) GROUP BY label, term), "
        "labs AS (SELECT * FROM (VALUES ('0'), ('1')) l(label)), "
        "grid AS (SELECT labs.label, vocab.term FROM labs CROSS JOIN vocab), "
        "theta AS (SELECT g.label, g.term, ln((coalesce(c.c, 0) + 1.0) / "
        "(sum(coalesce(c.c, 0)) OVER (PARTITION BY g.label) + (SELECT count(*) FROM vocab))) AS ll "
        "FROM grid g LEFT JOIN cnt c USING (label, term)), "
        "prior AS (SELECT labs.label, ln((coalesce(n, 0) + 1.0) / ((SELECT count(*) FROM tr) + 2.0)) AS lp "
        "FROM labs LEFT JOIN (SELECT label, count(*) AS n FROM tr GROUP BY label) USING (label)), "
        f"all_docs AS ({TRAINING_DOCS}), "
        "label0 AS (SELECT label FROM all_docs GROUP BY label ORDER BY count(*) DESC, label LIMIT 1)")


def _nb_scores(rows: str) -> str:
    """CTE ``scored(rid, margin, predicted_label)`` for ``rows(rid, tokens)``."""
    return (
        f"rows AS ({rows}), "
        "tok AS (SELECT rid, unnest(tokens) AS term FROM rows), "
        "contrib AS (SELECT rid, label, sum(ll) AS s FROM tok JOIN theta USING (term) GROUP BY rid, label), "
        "per AS (SELECT rows.rid, prior.label, prior.lp + coalesce(contrib.s, 0) AS score "
        "FROM rows CROSS JOIN prior LEFT JOIN contrib ON contrib.rid = rows.rid AND contrib.label = prior.label), "
        "scored AS (SELECT rid, sum(CASE WHEN label = '1' THEN score ELSE -score END) AS margin FROM per GROUP BY rid), "
        "scored_l AS (SELECT rid, margin, CASE WHEN margin > 0 THEN '1' WHEN margin < 0 THEN '0' "
        "ELSE (SELECT label FROM label0) END AS predicted_label FROM scored)")


_UNRATED_ROWS = (f"SELECT row_number() OVER () AS rid, review_id, restaurant_id, text, {tokens('text')} AS tokens "
                 "FROM unrated_reviews")
_DISTINCT_UNRATED = (f"SELECT review_id AS rid, review_id, any_value(restaurant_id) AS restaurant_id, "
                     f"any_value(text) AS text, any_value({tokens('text')}) AS tokens FROM unrated_reviews "
                     "GROUP BY review_id")

NB_PARAMETERS = (
    f"WITH {_nb_model(f'SELECT * FROM ({TRAINING_DOCS})')}, "
    "li AS (SELECT label, CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS INTEGER) AS label_index "
    "FROM all_docs GROUP BY label) "
    "SELECT theta.label, li.label_index, theta.term, prior.lp AS log_prior, theta.ll AS log_likelihood "
    "FROM theta JOIN prior USING (label) JOIN li USING (label)")

UNRATED_NB_SCORES = (
    f"WITH {_nb_model(f'SELECT * FROM ({TRAINING_DOCS})')}, {_nb_scores(_UNRATED_ROWS)} "
    "SELECT rows.review_id, predicted_label, margin FROM rows JOIN scored_l USING (rid)")

NEGATIVE_UNRATED_REVIEWS = (
    f"WITH {_nb_model(f'SELECT * FROM ({TRAINING_DOCS})')}, {_nb_scores(_UNRATED_ROWS)} "
    "SELECT rows.review_id, rows.text FROM rows JOIN scored_l USING (rid) WHERE predicted_label = '0'")

MOST_CONFIDENT_PREDICTIONS = (
    f"WITH {_nb_model(f'SELECT * FROM ({TRAINING_DOCS})')}, {_nb_scores(_DISTINCT_UNRATED)}, "
    "c AS (SELECT rows.review_id, predicted_label, CASE WHEN (SELECT label FROM label0) = '1' THEN margin "
    "ELSE -margin END AS confidence FROM rows JOIN scored_l USING (rid) "
    "WHERE predicted_label = (SELECT label FROM label0)) "
    "SELECT CAST(row_number() OVER (ORDER BY confidence DESC, review_id) AS INTEGER) AS rank, review_id, "
    "predicted_label, confidence FROM c QUALIFY rank <= 10")

RESTAURANT_SENTIMENT = (
    f"WITH {_nb_model(f'SELECT * FROM ({TRAINING_DOCS})')}, {_nb_scores(_DISTINCT_UNRATED)} "
    "SELECT restaurant_id, count(*) AS n_reviews, count(*) FILTER (WHERE predicted_label = '1') AS n_positive, "
    "count(*) FILTER (WHERE predicted_label = '1') / count(*) AS positive_share "
    "FROM rows JOIN scored_l USING (rid) GROUP BY restaurant_id")

RATING_DRIFT = (
    f"WITH months AS (SELECT restaurant_id, CAST(date_trunc('month', crawled_at) AS DATE) AS month, count(*) AS n_reviews, "
    f"count(*) FILTER (WHERE rating IN ('4', '5')) AS n_positive FROM ({CURRENT_RATED}) WHERE {VALID} GROUP BY ALL) "
    "SELECT *, n_positive / n_reviews AS positive_share, n_positive / n_reviews "
    "- lag(n_positive / n_reviews) OVER (PARTITION BY restaurant_id ORDER BY month) AS share_change FROM months")

INCREMENTAL_NB_SCORES = (
    f"WITH {_nb_model(f'SELECT * FROM ({TRAINING_DOCS})')}, {_nb_scores(_DISTINCT_UNRATED)} "
    "SELECT rows.review_id, predicted_label, margin FROM rows JOIN scored_l USING (rid)")

STREAM_NB_SCORES = (
    f"WITH {_nb_model(f'SELECT * FROM ({TRAINING_DOCS})')}, "
    f"{_nb_scores(_DISTINCT_UNRATED.replace('any_value(text) AS text', 'any_value(text) AS text, any_value(posted_at) AS posted_at'))} "
    "SELECT rows.review_id, rows.posted_at, predicted_label, margin FROM rows JOIN scored_l USING (rid)")

PREDICTIONS_FILE = (
    f"WITH {_nb_model(f'SELECT * FROM ({TRAINING_DOCS})')}, {_nb_scores(_UNRATED_ROWS)} "
    f"SELECT nullif(trim(regexp_replace(rows.text, {WHITE_SPACE_RUN.format()}, ' ', 'g'), ' '), '') AS text, "
    "predicted_label FROM rows JOIN scored_l USING (rid)")

_HOLDOUT = (
    f"WITH {_nb_model(f'SELECT * FROM ({TRAINING_DOCS}) WHERE bucket <> 9')}, "
    f"{_nb_scores(f'SELECT review_id AS rid, label, tokens FROM ({TRAINING_DOCS}) WHERE bucket = 9')}, "
    "h AS (SELECT rows.label AS true_label, predicted_label FROM rows JOIN scored_l USING (rid))")

NB_HOLDOUT_CONFUSION = (
    f"{_HOLDOUT}, pairs AS (SELECT * FROM (VALUES ('0', '0'), ('0', '1'), ('1', '0'), ('1', '1')) "
    "p(true_label, predicted_label)) "
    "SELECT pairs.true_label, pairs.predicted_label, count(h.true_label) AS n FROM pairs "
    "LEFT JOIN h USING (true_label, predicted_label) GROUP BY ALL")

_RECALL = ("(count(*) FILTER (WHERE true_label = '{l}' AND predicted_label = '{l}')) / "
           "nullif(count(*) FILTER (WHERE true_label = '{l}'), 0)")
_F1_PART = ("coalesce(count(*) FILTER (WHERE true_label = '{l}') / count(*) * 2 * "
            "count(*) FILTER (WHERE true_label = '{l}' AND predicted_label = '{l}') / "
            "nullif(count(*) FILTER (WHERE true_label = '{l}') + count(*) FILTER (WHERE predicted_label = '{l}'), 0), 0)")

NB_HOLDOUT_METRICS = (
    f"{_HOLDOUT}, m AS (SELECT ({_RECALL.format(l='0')} + {_RECALL.format(l='1')}) / 2 AS auc, "
    f"{_F1_PART.format(l='0')} + {_F1_PART.format(l='1')} AS weighted_f1, "
    "count(*) FILTER (WHERE true_label = predicted_label) / count(*) AS accuracy FROM h) "
    "SELECT 'auc' AS metric, auc AS value FROM m UNION ALL SELECT 'weighted_f1', weighted_f1 FROM m "
    "UNION ALL SELECT 'accuracy', accuracy FROM m UNION ALL SELECT 'error', 1 - accuracy FROM m")

NB_HOLDOUT_SCORE = (
    f"{_HOLDOUT} SELECT (SELECT count(*) FROM ({TRAINING_DOCS}) WHERE bucket <> 9) AS n_train, "
    f"(SELECT count(*) FROM h) AS n_test, ({_RECALL.format(l='0')} + {_RECALL.format(l='1')}) / 2 AS holdout_score "
    "FROM h")


def _fold_scores(fold: str) -> str:
    return (f"{_nb_model(f'SELECT * FROM ({TRAINING_DOCS}) WHERE bucket <> {fold}')}, "
            f"{_nb_scores(f'SELECT review_id AS rid, label, tokens FROM ({TRAINING_DOCS}) WHERE bucket = {fold}')}")


NB_FOLD_SCORES = " UNION ALL ".join(
    f"(WITH {_fold_scores(str(f))}, h AS (SELECT rows.label AS true_label, predicted_label FROM rows "
    "JOIN scored_l USING (rid)) "
    f"SELECT {f} AS fold, (SELECT count(*) FROM ({TRAINING_DOCS}) WHERE bucket <> {f}) AS n_train, "
    f"(SELECT count(*) FROM ({TRAINING_DOCS}) WHERE bucket = {f}) AS n_test, "
    f"({_RECALL.format(l='0')} + {_RECALL.format(l='1')}) / 2 AS balanced_accuracy FROM h)"
    for f in range(10))

NB_CROSS_VALIDATION = (
    f"WITH folds AS ({NB_FOLD_SCORES}), "
    f"{_nb_model(f'SELECT * FROM ({TRAINING_DOCS})')}, "
    f"{_nb_scores(f'SELECT review_id AS rid, label, tokens FROM ({TRAINING_DOCS})')}, "
    "h AS (SELECT rows.label AS true_label, predicted_label FROM rows JOIN scored_l USING (rid)) "
    f"SELECT (SELECT count(*) FROM ({TRAINING_DOCS})) AS n_rows, (SELECT avg(balanced_accuracy) FROM folds) "
    f"AS cv_score, ({_RECALL.format(l='0')} + {_RECALL.format(l='1')}) / 2 AS training_score FROM h")

TERM_POLARITY = (
    f"WITH {_nb_model(f'SELECT * FROM ({TRAINING_DOCS})')}, "
    "r AS (SELECT term, sum(CASE WHEN label = '1' THEN ll ELSE -ll END) AS log_ratio FROM theta GROUP BY term), "
    "o AS (SELECT term, count(*) FILTER (WHERE label = '1') AS n_positive, "
    "count(*) FILTER (WHERE label = '0') AS n_negative FROM occ GROUP BY term) "
    "SELECT r.term, r.log_ratio, coalesce(o.n_positive, 0) AS n_positive, coalesce(o.n_negative, 0) AS n_negative "
    "FROM r LEFT JOIN o USING (term)")

MISCLASSIFIED_HOLDOUT = (
    f"WITH {_nb_model(f'SELECT * FROM ({TRAINING_DOCS}) WHERE bucket <> 9')}, "
    f"{_nb_scores(f'SELECT review_id AS rid, review_id, label, text, tokens FROM ({TRAINING_DOCS}) WHERE bucket = 9')} "
    "SELECT rows.review_id, rows.label AS true_label, predicted_label, margin, rows.text "
    "FROM rows JOIN scored_l USING (rid) WHERE predicted_label <> rows.label")
