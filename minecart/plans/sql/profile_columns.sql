SELECT 'member_id' AS column_name, count(*) AS n_rows, count(*) - count(member_id) AS n_null, count(DISTINCT member_id) AS n_distinct FROM members
UNION ALL SELECT 'registered_at', count(*), count(*) - count(registered_at), count(DISTINCT registered_at) FROM members
UNION ALL SELECT 'gender', count(*), count(*) - count(gender), count(DISTINCT gender) FROM members
UNION ALL SELECT 'birth_year', count(*), count(*) - count(birth_year), count(DISTINCT birth_year) FROM members
UNION ALL SELECT 'city', count(*), count(*) - count(city), count(DISTINCT city) FROM members
UNION ALL SELECT 'level', count(*), count(*) - count(level), count(DISTINCT level) FROM members
UNION ALL SELECT 'channel', count(*), count(*) - count(channel), count(DISTINCT channel) FROM members
