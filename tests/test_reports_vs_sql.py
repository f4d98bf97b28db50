"""Each report against a DuckDB statement of the same result over the sf0.01 tables."""

import pytest

from kestrel.plans import prices, prices_sql, spam, spam_sql, students, students_sql

from compare import assert_same

CASES = [
    (spam.class_doc_counts, spam_sql.CLASS_DOC_COUNTS_SQL, ["label"]),
    (spam.class_doc_freq, spam_sql.CLASS_DOC_FREQ_SQL, ["label", "token"]),
    (spam.class_token_occurrences, spam_sql.CLASS_TOKEN_OCCURRENCES_SQL, ["label", "token"]),
    (spam.class_token_totals, spam_sql.CLASS_TOKEN_TOTALS_SQL, ["label"]),
    (spam.corpus_token_total, spam_sql.CORPUS_TOKEN_TOTAL_SQL, []),
    (spam.class_top_tokens, spam_sql.CLASS_TOP_TOKENS_SQL, ["label", "rank"]),
    (spam.message_tokens, spam_sql.MESSAGE_TOKENS_SQL, ["msg_id"]),
    (spam.message_token_stats, spam_sql.MESSAGE_TOKEN_STATS_SQL, ["msg_id"]),
    (spam.message_split_assignment, spam_sql.MESSAGE_SPLIT_ASSIGNMENT_SQL, ["msg_id"]),
    (spam.message_validation, spam_sql.MESSAGE_VALIDATION_SQL, ["msg_id", "problem"]),
    (spam.nb_priors, spam_sql.NB_PRIORS_SQL, ["label"]),
    (spam.nb_likelihoods, spam_sql.NB_LIKELIHOODS_SQL, ["label", "token"]),
    (spam.nb_smoothed_params, spam_sql.NB_SMOOTHED_PARAMS_SQL, ["label", "token"]),
    (spam.inbox_doc_freq_lookup, spam_sql.INBOX_DOC_FREQ_LOOKUP_SQL, ["msg_id", "label", "token"]),
    (spam.nb_scores_unsmoothed, spam_sql.NB_SCORES_UNSMOOTHED_SQL, ["msg_id", "label"]),
    (spam.nb_scores_token_prior, spam_sql.NB_SCORES_TOKEN_PRIOR_SQL, ["msg_id", "label"]),
    (spam.nb_scores_smoothed, spam_sql.NB_SCORES_SMOOTHED_SQL, ["msg_id", "label"]),
    (spam.nb_classify_unsmoothed, spam_sql.NB_CLASSIFY_UNSMOOTHED_SQL, ["msg_id"]),
    (spam.nb_classify_token_prior, spam_sql.NB_CLASSIFY_TOKEN_PRIOR_SQL, ["msg_id"]),
    (spam.nb_classify_smoothed, spam_sql.NB_CLASSIFY_SMOOTHED_SQL, ["msg_id"]),
    (spam.nb_predicted_class_counts, spam_sql.NB_PREDICTED_CLASS_COUNTS_SQL, ["label"]),
    (spam.sender_spam_share, spam_sql.SENDER_SPAM_SHARE_SQL, ["sender"]),
    (spam.holdout_spam_predictions, spam_sql.HOLDOUT_SPAM_PREDICTIONS_SQL, ["msg_id"]),
    (spam.holdout_spam_metrics, spam_sql.HOLDOUT_SPAM_METRICS_SQL, []),
    (spam.nb_variant_holdout_comparison, spam_sql.NB_VARIANT_HOLDOUT_COMPARISON_SQL, ["variant"]),
    (spam.nb_model_train, spam_sql.NB_MODEL_TRAIN_SQL, ["label", "token"]),
    (spam.nb_model_incremental_update, spam_sql.NB_MODEL_TRAIN_SQL, ["label", "token"]),
    (prices.price_line_count, prices_sql.PRICE_LINE_COUNT_SQL, []),
    (prices.price_file_report, prices_sql.PRICE_FILE_REPORT_SQL, ["file"]),
    (prices.price_line_quarantine, prices_sql.PRICE_LINE_QUARANTINE_SQL, ["file", "line_no"]),
    (prices.price_lines_parse, prices_sql.PRICE_LINES_PARSE_SQL, ["file", "line_no"]),
    (prices.price_split_assignment, prices_sql.PRICE_SPLIT_ASSIGNMENT_SQL, ["file", "line_no"]),
    (prices.price_features_linear, prices_sql.PRICE_FEATURES_LINEAR_SQL, ["file", "line_no"]),
    (prices.price_features_logistic, prices_sql.PRICE_FEATURES_LOGISTIC_SQL, ["file", "line_no"]),
    (prices.linear_gradient, prices_sql.LINEAR_GRADIENT_SQL, ["term"]),
    (prices.logistic_gradient, prices_sql.LOGISTIC_GRADIENT_SQL, ["term"]),
    (students.student_table_build, students_sql.STUDENT_TABLE_BUILD_SQL, ["id"]),
    (students.students_first_rows, students_sql.STUDENTS_FIRST_ROWS_SQL, ["id"]),
    (students.student_flags, students_sql.STUDENT_FLAGS_SQL, ["id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, scale, job, sql, keys):
    tables = f"{data_root}/{scale}"
    assert_same(job(spark, tables), sql, tables, keys)
