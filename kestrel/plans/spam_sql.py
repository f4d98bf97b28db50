"""DuckDB SQL that states what the spam reports return, for cross-checking.

Each constant runs over the raw tables registered as views under their own
names (``messages``, ``inbox``, ``classes``) and computes the same result as
the job of the same name in :mod:`kestrel.plans.spam`, written the plain way:
one global ordering, cross joins of messages with classes, list functions.
"""

from kestrel.functions.text import TOKEN_PATTERN, WHITE_SPACE_CLASS

_TRAIN = f"""
train AS (SELECT DISTINCT msg_id, label, text FROM messages WHERE label IS NOT NULL),
tok AS (
  SELECT msg_id, label, text, regexp_extract_all(coalesce(text, ''), '{TOKEN_PATTERN}') AS tokens
  FROM train
),
doc_freq AS (
  SELECT label, token, count(*)::BIGINT AS doc_freq
  FROM (SELECT msg_id, label, unnest(list_distinct(tokens)) AS token FROM tok)
  GROUP BY label, token
),
cls AS (
  SELECT label, count(*)::BIGINT AS n_k, coalesce(sum(len(tokens)), 0)::BIGINT AS n_tokens
  FROM tok GROUP BY label
),
totals AS (SELECT sum(n_k)::DOUBLE AS n_all, count(*)::DOUBLE AS k, sum(n_tokens)::DOUBLE AS t FROM cls)
"""

CLASS_DOC_COUNTS_SQL = f"WITH {_TRAIN} SELECT label, n_k AS n_docs FROM cls"

CLASS_DOC_FREQ_SQL = f"WITH {_TRAIN} SELECT label, token, doc_freq FROM doc_freq"

CLASS_TOKEN_OCCURRENCES_SQL = f"""WITH {_TRAIN}
SELECT label, token, count(*)::BIGINT AS occurrences
FROM (SELECT label, unnest(tokens) AS token FROM tok) GROUP BY label, token"""

CLASS_TOKEN_TOTALS_SQL = f"WITH {_TRAIN} SELECT label, n_tokens FROM cls"

CORPUS_TOKEN_TOTAL_SQL = f"WITH {_TRAIN} SELECT coalesce(sum(len(tokens)), 0)::BIGINT AS total_tokens FROM tok"

CLASS_TOP_TOKENS_SQL = f"""WITH {_TRAIN}
SELECT label, rank::INTEGER AS rank, token, doc_freq FROM (
  SELECT label, token, doc_freq,
         row_number() OVER (PARTITION BY label ORDER BY doc_freq DESC, token ASC) AS rank
  FROM doc_freq)
WHERE rank <= 20"""

MESSAGE_TOKENS_SQL = f"""
SELECT msg_id, regexp_extract_all(coalesce(text, ''), '{TOKEN_PATTERN}') AS tokens
FROM (SELECT DISTINCT msg_id, text FROM messages)"""

MESSAGE_TOKEN_STATS_SQL = f"""
SELECT msg_id, len(tokens)::BIGINT AS n_tokens, len(list_distinct(tokens))::BIGINT AS n_distinct,
       coalesce(length(text), 0)::BIGINT AS n_chars
FROM (SELECT msg_id, text, regexp_extract_all(coalesce(text, ''), '{TOKEN_PATTERN}') AS tokens
      FROM (SELECT DISTINCT msg_id, text FROM messages))"""

MESSAGE_SPLIT_ASSIGNMENT_SQL = """
SELECT msg_id, label, position, position <= (n * 75) // 100 AS train FROM (
  SELECT msg_id, label, row_number() OVER (ORDER BY msg_id) AS position, count(*) OVER () AS n
  FROM (SELECT DISTINCT msg_id, label FROM messages WHERE label IS NOT NULL))"""

MESSAGE_VALIDATION_SQL = f"""
WITH per_id AS (
  SELECT msg_id, count(*)::BIGINT AS copies, any_value(label) AS label, any_value(text) AS text
  FROM messages GROUP BY msg_id
), known AS (SELECT DISTINCT label FROM classes)
SELECT msg_id, 'redelivered' AS problem, copies FROM per_id WHERE copies > 1
UNION ALL SELECT msg_id, 'no_label', copies FROM per_id WHERE label IS NULL
UNION ALL SELECT msg_id, 'unknown_label', copies FROM per_id
  WHERE label IS NOT NULL AND label NOT IN (SELECT label FROM known)
UNION ALL SELECT msg_id, 'no_text', copies FROM per_id WHERE text IS NULL
UNION ALL SELECT msg_id, 'blank_text', copies FROM per_id
  WHERE text IS NOT NULL AND regexp_full_match(text, '[{WHITE_SPACE_CLASS}]*')"""

NB_PRIORS_SQL = f"WITH {_TRAIN} SELECT label, n_k / (SELECT n_all FROM totals) AS prior FROM cls"

NB_LIKELIHOODS_SQL = f"""WITH {_TRAIN}
SELECT d.label, d.token, d.doc_freq / c.n_k::DOUBLE AS likelihood
FROM doc_freq d JOIN cls c USING (label)"""

NB_SMOOTHED_PARAMS_SQL = f"""WITH {_TRAIN}
SELECT c.label, v.token, (c.n_k + 1) / ((SELECT n_all + k FROM totals)) AS prior,
       (coalesce(d.doc_freq, 0) + 1) / (c.n_k + 2.0) AS likelihood
FROM (SELECT DISTINCT token FROM doc_freq) v CROSS JOIN cls c
LEFT JOIN doc_freq d ON d.label = c.label AND d.token = v.token"""

_SCORE = """
occ AS (
  SELECT msg_id, token, count(*)::BIGINT AS occurrences
  FROM (SELECT msg_id, unnest(tokens) AS token FROM q) GROUP BY msg_id, token
),
contrib AS (
  SELECT o.msg_id, c.label,
         sum(o.occurrences * ln((coalesce(d.doc_freq, 0) + 1.0) / (c.n_k + 2.0))) AS smooth_sum,
         sum(o.occurrences * ln(d.doc_freq / c.n_k::DOUBLE)) AS plain_sum,
         bool_or(d.doc_freq IS NULL) AS has_zero
  FROM occ o CROSS JOIN cls c
  LEFT JOIN doc_freq d ON d.label = c.label AND d.token = o.token
  GROUP BY o.msg_id, c.label
),
scores AS (
  SELECT q.msg_id, c.label,
         ln((c.n_k + 1) / (SELECT n_all + k FROM totals)) + coalesce(x.smooth_sum, 0) AS smoothed,
         CASE WHEN coalesce(x.has_zero, false) THEN NULL
              ELSE ln(c.n_k / (SELECT n_all FROM totals)) + coalesce(x.plain_sum, 0) END AS plain,
         CASE WHEN coalesce(x.has_zero, false) THEN NULL
              ELSE ln(c.n_k / (SELECT t FROM totals)) + coalesce(x.plain_sum, 0) END AS token_prior
  FROM q CROSS JOIN cls c
  LEFT JOIN contrib x ON x.msg_id = q.msg_id AND x.label = c.label
)"""

_INBOX = f"""
q AS (
  SELECT msg_id, regexp_extract_all(coalesce(text, ''), '{TOKEN_PATTERN}') AS tokens
  FROM (SELECT DISTINCT msg_id, text FROM inbox)
)"""


def _pick(variant: str, extra: str = "") -> str:
    return f"""
SELECT msg_id{extra}, label AS prediction, {variant} AS log_score FROM (
  SELECT s.*, row_number() OVER (
    PARTITION BY s.msg_id ORDER BY round(s.{variant}, 9) DESC NULLS LAST, s.label) AS rn
  FROM scores s) WHERE rn = 1"""


NB_SCORES_UNSMOOTHED_SQL = f"WITH {_TRAIN}, {_INBOX}, {_SCORE} SELECT msg_id, label, plain AS log_score FROM scores"
NB_SCORES_TOKEN_PRIOR_SQL = (
    f"WITH {_TRAIN}, {_INBOX}, {_SCORE} SELECT msg_id, label, token_prior AS log_score FROM scores"
)
NB_SCORES_SMOOTHED_SQL = f"WITH {_TRAIN}, {_INBOX}, {_SCORE} SELECT msg_id, label, smoothed AS log_score FROM scores"

NB_CLASSIFY_UNSMOOTHED_SQL = f"WITH {_TRAIN}, {_INBOX}, {_SCORE} {_pick('plain')}"
NB_CLASSIFY_TOKEN_PRIOR_SQL = f"WITH {_TRAIN}, {_INBOX}, {_SCORE} {_pick('token_prior')}"
NB_CLASSIFY_SMOOTHED_SQL = f"WITH {_TRAIN}, {_INBOX}, {_SCORE} {_pick('smoothed')}"

INBOX_DOC_FREQ_LOOKUP_SQL = f"""WITH {_TRAIN}, {_INBOX},
occ AS (
  SELECT msg_id, token, count(*)::BIGINT AS occurrences
  FROM (SELECT msg_id, unnest(tokens) AS token FROM q) GROUP BY msg_id, token
)
SELECT o.msg_id, c.label, o.token, o.occurrences, coalesce(d.doc_freq, 0)::BIGINT AS doc_freq
FROM occ o CROSS JOIN cls c LEFT JOIN doc_freq d ON d.label = c.label AND d.token = o.token"""

NB_PREDICTED_CLASS_COUNTS_SQL = f"""WITH {_TRAIN}, {_INBOX}, {_SCORE},
pred AS ({_pick('smoothed')}),
counts AS (SELECT prediction AS label, count(*)::BIGINT AS n FROM pred GROUP BY prediction)
SELECT coalesce(c.label, n.label) AS label, c.name, coalesce(n.n, 0)::BIGINT AS n_predicted
FROM classes c FULL OUTER JOIN counts n ON c.label = n.label"""

SENDER_SPAM_SHARE_SQL = f"""WITH {_TRAIN}, {_INBOX}, {_SCORE},
pred AS ({_pick('smoothed')}),
senders AS (SELECT DISTINCT msg_id, sender FROM inbox)
SELECT s.sender, count(*)::BIGINT AS n_messages,
       count(*) FILTER (WHERE p.prediction = 1)::BIGINT AS n_spam,
       (count(*) FILTER (WHERE p.prediction = 1)) / count(*)::DOUBLE AS spam_share
FROM senders s JOIN pred p USING (msg_id) GROUP BY s.sender"""

_HOLDOUT_TRAIN = f"""
labelled AS (
  SELECT msg_id, label, text, row_number() OVER (ORDER BY msg_id) AS position, count(*) OVER () AS n
  FROM (SELECT DISTINCT msg_id, label, text FROM messages WHERE label IS NOT NULL)
),
train AS (SELECT msg_id, label, text FROM labelled WHERE position <= (n * 75) // 100),
held AS (SELECT msg_id, label AS actual, text FROM labelled WHERE position > (n * 75) // 100),
tok AS (
  SELECT msg_id, label, text, regexp_extract_all(coalesce(text, ''), '{TOKEN_PATTERN}') AS tokens
  FROM train
),
doc_freq AS (
  SELECT label, token, count(*)::BIGINT AS doc_freq
  FROM (SELECT msg_id, label, unnest(list_distinct(tokens)) AS token FROM tok)
  GROUP BY label, token
),
cls AS (
  SELECT label, count(*)::BIGINT AS n_k, coalesce(sum(len(tokens)), 0)::BIGINT AS n_tokens
  FROM tok GROUP BY label
),
totals AS (SELECT sum(n_k)::DOUBLE AS n_all, count(*)::DOUBLE AS k, sum(n_tokens)::DOUBLE AS t FROM cls),
q AS (
  SELECT msg_id, actual, regexp_extract_all(coalesce(text, ''), '{TOKEN_PATTERN}') AS tokens FROM held
)"""

HOLDOUT_SPAM_PREDICTIONS_SQL = f"""WITH {_HOLDOUT_TRAIN}, {_SCORE},
pred AS ({_pick('smoothed')})
SELECT p.msg_id, q.actual AS label, p.prediction, p.log_score FROM pred p JOIN q USING (msg_id)"""

HOLDOUT_SPAM_METRICS_SQL = f"""WITH {_HOLDOUT_TRAIN}, {_SCORE},
pred AS ({_pick('smoothed')}),
c AS (
  SELECT count(*)::BIGINT AS n,
         count(*) FILTER (WHERE q.actual = 1 AND p.prediction = 1)::BIGINT AS tp,
         count(*) FILTER (WHERE q.actual <> 1 AND p.prediction = 1)::BIGINT AS fp,
         count(*) FILTER (WHERE q.actual = 1 AND p.prediction <> 1)::BIGINT AS fn,
         count(*) FILTER (WHERE q.actual <> 1 AND p.prediction <> 1)::BIGINT AS tn
  FROM pred p JOIN q USING (msg_id)
), r AS (
  SELECT *, (tp + tn) / nullif(n, 0)::DOUBLE AS accuracy, tp / nullif(tp + fn, 0)::DOUBLE AS recall,
         tp / nullif(tp + fp, 0)::DOUBLE AS precision FROM c
)
SELECT n, tp, fp, fn, tn, accuracy, recall, precision,
       2 * precision * recall / nullif(precision + recall, 0) AS f1 FROM r"""

NB_VARIANT_HOLDOUT_COMPARISON_SQL = f"""WITH {_HOLDOUT_TRAIN}, {_SCORE},
p1 AS ({_pick('plain')}), p2 AS ({_pick('token_prior')}), p3 AS ({_pick('smoothed')}),
allp AS (
  SELECT 'plain' AS variant, msg_id, prediction FROM p1
  UNION ALL SELECT 'token_prior', msg_id, prediction FROM p2
  UNION ALL SELECT 'smoothed', msg_id, prediction FROM p3
)
SELECT variant, count(*)::BIGINT AS n_heldout,
       count(*) FILTER (WHERE prediction = q.actual)::BIGINT AS n_correct,
       (count(*) FILTER (WHERE prediction = q.actual)) / nullif(count(*), 0)::DOUBLE AS accuracy
FROM allp JOIN q USING (msg_id) GROUP BY variant"""

NB_MODEL_TRAIN_SQL = f"""WITH {_TRAIN}
SELECT d.label, d.token, d.doc_freq, c.n_k AS n_docs, c.n_tokens
FROM doc_freq d JOIN cls c USING (label)"""


def inbox_predictions_prefix(variant: str = "smoothed") -> str:
    """``WITH ..., pred AS (...)``: per distinct inbox msg_id, the chosen class and its log score."""
    return f"WITH {_TRAIN}, {_INBOX}, {_SCORE}, pred AS ({_pick(variant)})"
