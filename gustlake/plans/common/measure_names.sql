'wind_speed_mps', 'rotor_rpm', 'power_output_kw', 'nacelle_temp_c'
