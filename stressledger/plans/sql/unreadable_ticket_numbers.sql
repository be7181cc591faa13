WITH fields(label, field_name) AS (
    VALUES ('イニシャル測定_測定順', 'init_seq'), ('パルス幅(us)_実測', 'pulse_us'),
           ('周波数(kHz)_実測', 'freq_khz'), ('タイマー時間(h)_実際', 'timer_h'),
           ('アフター測定_測定順', 'after_seq'), ('温度(℃)', 'temp_c'), ('電流(A)', 'current_a')
)
SELECT src_file, row_no AS src_row, field_name, cell_text
FROM {{shared/ticket_data_cells}} JOIN fields USING (label)
WHERE if(field_name LIKE '%seq', whole, number) IS NULL
