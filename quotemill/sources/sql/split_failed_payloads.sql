-- uses: judged_responses
SELECT response_id, crypto_id, endpoint, reason
FROM judged_responses
