SELECT dataset, run_id, caminho_local, caminho_relativo, nome_arquivo, origem_url, arquivo_origem,
    coalesce(grupo_mescla_padrao, '') AS grupo_mescla_padrao, origem_tipo
FROM manifest_rows
