-- How each registration joins its network.
WITH norm AS (
    SELECT device_id, mac, regexp_replace(coalesce(ssid, ''), '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS ssid, coalesce(use_static, false) AS use_static,
           CASE WHEN coalesce(use_static, false) THEN regexp_replace(coalesce(ip, ''), '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') ELSE '' END AS ip,
           CASE WHEN coalesce(use_static, false) THEN regexp_replace(coalesce(gateway, ''), '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') ELSE '' END AS gateway,
           CASE WHEN coalesce(use_static, false) THEN regexp_replace(coalesce(subnet, ''), '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') ELSE '' END AS subnet,
           CASE WHEN coalesce(use_static, false) THEN regexp_replace(coalesce(dns1, ''), '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') ELSE '' END AS dns1,
           CASE WHEN coalesce(use_static, false) THEN regexp_replace(coalesce(dns2, ''), '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') ELSE '' END AS dns2,
           updated_at
    FROM configs
),
modes AS (
    SELECT device_id, mac, updated_at,
           CASE WHEN ssid = '' THEN 'unconfigured'
                WHEN (regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_bool_and(list_transform(string_split(ip, '.'), lambda g: TRY_CAST(g AS INTEGER) <= 255))) AND (regexp_full_match(gateway, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_bool_and(list_transform(string_split(gateway, '.'), lambda g: TRY_CAST(g AS INTEGER) <= 255))) AND (regexp_full_match(subnet, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_bool_and(list_transform(string_split(subnet, '.'), lambda g: TRY_CAST(g AS INTEGER) <= 255))) THEN 'static'
                ELSE 'dhcp' END AS mode
    FROM norm
)
SELECT device_id, mac, mode FROM modes
