WITH labels AS (
    FROM {{shared/ticket_labels}}
), roles AS (
    SELECT l.label, (l.col_no < pointer.col_no) IS TRUE AS inherited,
           inherited AND (l.col_no > model.col_no) IS TRUE AS identifies
    FROM labels l
    LEFT JOIN labels model ON model.src_file = l.src_file AND model.label = '機種'
    LEFT JOIN labels pointer ON pointer.src_file = l.src_file AND pointer.label = 'イニシャル測定_測定順'
    WHERE l.label NOT IN (
        'header', '↓', '機種', 'ロット', 'S/N', '投入日時',
        'イニシャル測定_レシピ名', 'イニシャル測定_ファイル名', 'イニシャル測定_測定順',
        'パルス幅(us)_実測', '周波数(kHz)_実測', 'タイマー時間(h)_実際',
        'アフター測定_レシピ名', 'アフター測定_ファイル名', 'アフター測定_測定順')
    QUALIFY l.src_file = min(l.src_file) OVER (PARTITION BY l.label)
), measured AS (
    FROM {{shared/summary_of_sheets}}
), timeline AS (
    SELECT DISTINCT * EXCLUDE (metric, value) FROM measured
), notes AS (
    SELECT device_id, run_no, label, identifies, cell_text
    FROM timeline JOIN {{shared/ticket_data_cells}} USING (src_file) JOIN roles USING (label)
    WHERE row_no = src_row AND (run_no > 0 OR inherited)
), identities AS (
    SELECT device_id, run_no, model, lot, serial,
           list((label, cell_text) ORDER BY label) FILTER (identifies) AS attributes
    FROM timeline LEFT JOIN notes USING (device_id, run_no) GROUP BY ALL
), placed AS (
    SELECT device_id, run_no, model,
           min(run_no) OVER (PARTITION BY model, lot, serial, attributes) AS first_run_no
    FROM identities
)
SELECT DISTINCT device_id, first_run_no,
       CASE WHEN identifies THEN 'identity' ELSE 'run' END AS column_role,
       CASE WHEN identifies THEN label ELSE run_no || '_' || label END AS column_name,
       model, cell_text, NULL::DOUBLE AS value
FROM placed JOIN notes USING (device_id, run_no) WHERE cell_text <> ''
UNION ALL
SELECT device_id, first_run_no, 'metric', run_no || '_' || metric, placed.model, NULL, value
FROM placed JOIN measured USING (device_id, run_no) WHERE value IS NOT NULL
