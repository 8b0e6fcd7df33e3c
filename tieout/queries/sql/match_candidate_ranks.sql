SELECT side, id, file, day, type, amount,
       CASE WHEN type IS NOT NULL AND amount IS NOT NULL THEN place END AS rank,
       (SELECT count(*) FROM run other
        WHERE other.side <> own.side AND other.day = own.day AND other.type = own.type
          AND other.amount = own.amount) AS candidates,
       partner_id IS NOT NULL AS matched
FROM run own
