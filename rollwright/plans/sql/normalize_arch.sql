-- The build that fits each host.
WITH builds (build, spellings) AS (
    VALUES
        ('32', ['i386', 'i686']), ('64', ['amd64', 'x86_64']), ('arm32-v5', ['armv5tel']), ('arm32-v6', ['armv6l']),
        ('arm32-v7a', ['armv7', 'armv7l']), ('arm64-v8a', ['armv8', 'aarch64']), ('mips32', ['mips']),
        ('mips32le', ['mipsle']), ('mips64', ['mips64']), ('mips64le', ['mips64le']), ('ppc64', ['ppc64']),
        ('ppc64le', ['ppc64le']), ('riscv64', ['riscv64']), ('s390x', ['s390x'])
), hard_float AS (
    SELECT host_id FROM fact_lines
    WHERE source = 'cpuinfo' AND contains(line, 'Features') AND regexp_matches(line, '\bvfp\b')
)
SELECT
    host_id, hosts.machine AS raw_machine,
    CASE WHEN build IN ('arm32-v6', 'arm32-v7a') AND host_id NOT IN (FROM hard_float) THEN 'arm32-v5' ELSE build END
        AS machine
FROM hosts LEFT JOIN (SELECT build, unnest(spellings) AS spelling FROM builds) ON spelling = hosts.machine
