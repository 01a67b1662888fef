WITH $labelled
SELECT unnest([
    {view_name: 'vw_kpis_gerais', row_count: 1},
    {view_name: 'vw_ranking_deputados', row_count: count(DISTINCT [member_id])},
    {view_name: 'vw_ranking_partidos', row_count: count(DISTINCT [sigla_partido])},
    {view_name: 'vw_ranking_ufs', row_count: count(DISTINCT [sigla_uf])},
    {view_name: 'vw_ranking_fornecedores', row_count: count(DISTINCT [nome_fornecedor, cnpj_cpf_fornecedor])},
    {view_name: 'vw_ranking_tipos_despesa', row_count: count(DISTINCT [tipo_despesa])},
    {view_name: 'vw_evolucao_mensal', row_count: count(DISTINCT [ano, mes])}
], recursive := true), $spending
FROM labelled
