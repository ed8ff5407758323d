-- uses: session_summary
SELECT user_id, session_id, session_start, primary_category FROM session_summary
