-- uses: stream_score_updates, rank_funds
SELECT row_number() OVER (ORDER BY investment_score DESC, fund_key) AS rank, *
FROM (
    SELECT fund_key, update_id, investment_score
    FROM stream_score_updates SEMI JOIN (FROM valid_updates WHERE age = 1) USING (update_id)
    UNION ALL
    SELECT fund_key, NULL, investment_score FROM rank_funds ANTI JOIN valid_updates USING (fund_key)
)
QUALIFY rank <= 50
