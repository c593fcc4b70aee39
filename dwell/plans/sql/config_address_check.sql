-- Every non-empty raw address field, trimmed, with its validity.
WITH f AS (
SELECT device_id, 'ip' AS field, regexp_replace(coalesce(ip, ''), '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS value FROM configs
    UNION ALL SELECT device_id, 'gateway' AS field, regexp_replace(coalesce(gateway, ''), '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS value FROM configs
    UNION ALL SELECT device_id, 'subnet' AS field, regexp_replace(coalesce(subnet, ''), '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS value FROM configs
    UNION ALL SELECT device_id, 'dns1' AS field, regexp_replace(coalesce(dns1, ''), '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS value FROM configs
    UNION ALL SELECT device_id, 'dns2' AS field, regexp_replace(coalesce(dns2, ''), '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS value FROM configs
)
SELECT device_id, field, value, (regexp_full_match(value, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_bool_and(list_transform(string_split(value, '.'), lambda g: TRY_CAST(g AS INTEGER) <= 255))) AS valid FROM f WHERE value <> ''
