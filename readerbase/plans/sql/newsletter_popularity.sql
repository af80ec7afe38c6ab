-- The profiles that hold each newsletter.
SELECT coalesce(sum(COLUMNS('^nl_(.*?)(_daily)?$')::INT), 0)::BIGINT AS '\1' FROM newsletter
