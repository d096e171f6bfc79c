SELECT sha256(content) AS sha256, octet_length(content) AS n_bytes, count(*) AS n_files,
    first(caminho_local ORDER BY staged_at, caminho_local) AS keep_path,
    octet_length(content) * (count(*) - 1) AS wasted_bytes
FROM staged_files WHERE content IS NOT NULL GROUP BY content HAVING count(*) > 1
