SELECT DISTINCT ON (order_id) *
FROM (
    SELECT review_id, order_id, review_score::INTEGER AS review_score, review_comment_title, review_comment_message,
           review_creation_date::TIMESTAMP AS review_created_at,
           review_answer_timestamp::TIMESTAMP AS review_answered_at
    FROM raw_order_reviews
)
ORDER BY review_answered_at DESC NULLS LAST, review_id, review_score, review_created_at,
         review_comment_title, review_comment_message
