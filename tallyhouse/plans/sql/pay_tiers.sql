-- A tier applies where rating_from <= mean rating < rating_below.
SELECT * FROM (
    VALUES (-1000000000.0, 4.0, 5, 100), (4.0, 4.5, 7, 150), (4.5, 4.9, 8, 175), (4.9, 1000000000.0, 10, 200)
) AS tiers(rating_from, rating_below, payout_percent, minimum)
