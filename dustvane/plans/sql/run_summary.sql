SELECT * FROM described_runs
