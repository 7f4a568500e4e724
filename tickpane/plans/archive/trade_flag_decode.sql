SELECT row_id,
       CASE WHEN regexp_full_match(flags, '[0-9]{1,9}') THEN flags::INTEGER END AS flag_bits,
       CASE flag_bits % 8 WHEN 1 THEN 'SELL' WHEN 2 THEN 'BUY' WHEN 4 THEN 'UNKNOWN'
            ELSE 'INVALID' END AS side,
       flag_bits % 16 >= 8 AS is_reversed,
       is_buy AS is_counted
FROM archive
WHERE msg_type = '0'
