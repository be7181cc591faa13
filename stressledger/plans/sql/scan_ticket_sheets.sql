SELECT src_file, row_no AS src_row,
       max(cell_text) FILTER (label = '機種') AS model,
       max(cell_text) FILTER (label = 'ロット') AS lot,
       max(cell_text) FILTER (label = 'S/N') AS serial,
       max(cell_text) FILTER (label = 'イニシャル測定_レシピ名') AS init_recipe,
       max(cell_text) FILTER (label = 'イニシャル測定_ファイル名') AS init_file,
       max(whole) FILTER (label = 'イニシャル測定_測定順') AS init_seq,
       max(cell_text) FILTER (label = '投入日時') AS loaded_at,
       max(number) FILTER (label = 'パルス幅(us)_実測') AS pulse_us,
       max(number) FILTER (label = '周波数(kHz)_実測') AS freq_khz,
       max(number) FILTER (label = 'タイマー時間(h)_実際') AS timer_h,
       max(cell_text) FILTER (label = 'アフター測定_レシピ名') AS after_recipe,
       max(cell_text) FILTER (label = 'アフター測定_ファイル名') AS after_file,
       max(whole) FILTER (label = 'アフター測定_測定順') AS after_seq
FROM {{shared/ticket_data_cells}} GROUP BY src_file, row_no
