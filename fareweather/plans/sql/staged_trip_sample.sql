SELECT * EXCLUDE (sampled) FROM quarter_facts WHERE sampled
