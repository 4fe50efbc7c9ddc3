-- uses: session_length_histograms
SELECT * EXCLUDE (measure) FROM session_length_histograms WHERE measure = 'step_length'
