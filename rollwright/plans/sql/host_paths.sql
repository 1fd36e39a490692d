-- Each host's thirty managed paths as a list, in the order of their ids.
WITH folders AS (
    SELECT
        host_id,
        '/usr/local/bin/' || project AS program,
        coalesce(rtrim(nullif(dat_path, ''), '/'), '/usr/local/share/' || project) AS dat,
        coalesce(rtrim(nullif(json_path, ''), '/'), '/usr/local/etc/' || project) AS config,
        rtrim(nullif(jsons_path, ''), '/') AS fragments,
        '/var/log/' || project AS logs,
        '/etc/systemd/system/' || project || '.service' AS main_unit,
        '/etc/systemd/system/' || project || '@.service' AS template_unit
    FROM hosts
)
SELECT
    host_id,
    [
        program, program || 'ctl', dat, dat || '/geoip.dat', dat || '/geosite.dat', dat || '/.undat',
        config, config || '/config.json', fragments,
        fragments || '/00_log.json', fragments || '/01_api.json', fragments || '/02_dns.json',
        fragments || '/03_routing.json', fragments || '/04_policy.json', fragments || '/05_inbounds.json',
        fragments || '/06_outbounds.json', fragments || '/07_transport.json', fragments || '/08_stats.json',
        fragments || '/09_reverse.json',
        logs, logs || '/access.log', logs || '/error.log',
        main_unit, template_unit, main_unit || '.d', template_unit || '.d',
        main_unit || '.d/10-donot_touch_single_conf.conf', template_unit || '.d/10-donot_touch_single_conf.conf',
        main_unit || '.d/10-donot_touch_multi_conf.conf', template_unit || '.d/10-donot_touch_multi_conf.conf'
    ] AS paths
FROM folders
