SELECT sample_id, member_id, CAST(CAST(('0x' || substr(md5('42:' || CAST(member_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 5 AS INTEGER) AS fold FROM samples WHERE split = 'train'
