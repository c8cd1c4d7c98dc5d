-- Metadata contract errors per file.
WITH r AS (
  SELECT file_uri, list_filter([
    CASE WHEN conversation_id IS NULL OR trim(conversation_id) = '' THEN 'missing_conversation_id' END,
    CASE WHEN direction IS NULL OR trim(direction) = '' THEN 'missing_direction' END,
    CASE WHEN NOT (direction IS NULL OR trim(direction) = '') AND direction NOT IN ('INBOUND', 'OUTBOUND') THEN 'bad_direction' END,
    CASE WHEN business_line IS NULL OR trim(business_line) = '' THEN 'missing_business_line' END,
    CASE WHEN NOT (business_line IS NULL OR trim(business_line) = '') AND business_line NOT IN ('COLLECTIONS', 'LOANS') THEN 'bad_business_line' END,
    CASE WHEN queue IS NULL OR trim(queue) = '' THEN 'missing_queue' END,
    CASE WHEN NOT (queue IS NULL OR trim(queue) = '') AND queue NOT IN ('STANDARD', 'HARDSHIP', 'DISPUTE', 'SUPPORT', 'ESCALATION') THEN 'bad_queue' END,
    CASE WHEN agent_id IS NULL OR trim(agent_id) = '' THEN 'missing_agent_id' END,
    CASE WHEN call_outcome IS NOT NULL AND call_outcome NOT IN ('PAYMENT_ARRANGED', 'PROMISE_TO_PAY', 'PAID_IN_FULL', 'HARDSHIP_REFERRAL',
      'DISPUTE_LOGGED', 'CALLBACK_SCHEDULED', 'NO_RESOLUTION', 'ESCALATED', 'WRONG_PARTY', 'INFORMATION_PROVIDED', 'COMPLAINT_LOGGED') THEN 'bad_outcome' END,
    CASE WHEN duration_sec < 0 THEN 'bad_duration' END
  ], lambda x: x IS NOT NULL) AS e
  FROM call_metadata)
SELECT file_uri, list_sort(list_distinct(flatten(list(e)))) AS errors, len(list_distinct(flatten(list(e)))) = 0 AS valid
FROM r GROUP BY file_uri
