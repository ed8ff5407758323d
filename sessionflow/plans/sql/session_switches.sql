-- uses: session_summary
SELECT user_id, session_id, domain_switches, category_switches FROM session_summary
