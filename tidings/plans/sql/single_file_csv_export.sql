SELECT company_id, status, pub_date, score FROM company_scores
