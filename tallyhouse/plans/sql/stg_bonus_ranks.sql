SELECT * FROM bonus_ranks WHERE id >= 0 AND bonus_percent >= 0 AND length(name) <= 2048
