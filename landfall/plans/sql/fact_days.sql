-- The time dimension of a full build, which leaves out days that only refused rows have.
-- uses: time_dimension, staged_arrivals
SELECT * FROM time_dimension WHERE start_time IN (SELECT start_time FROM staged_arrivals)
