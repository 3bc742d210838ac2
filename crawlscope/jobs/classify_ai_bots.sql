SELECT id, CASE WHEN (CASE WHEN contains(lower(coalesce(user_agent, '')), 'gptbot') THEN 'GPTBot' WHEN contains(lower(coalesce(user_agent, '')), 'oai-searchbot') THEN 'OAI-SearchBot' WHEN contains(lower(coalesce(user_agent, '')), 'chatgpt-user') THEN 'ChatGPT-User' WHEN contains(lower(coalesce(user_agent, '')), 'claudebot') THEN 'ClaudeBot' WHEN contains(lower(coalesce(user_agent, '')), 'claude-searchbot') THEN 'Claude-SearchBot' WHEN contains(lower(coalesce(user_agent, '')), 'claude-user') THEN 'Claude-User' WHEN contains(lower(coalesce(user_agent, '')), 'google-extended') THEN 'Google-Extended' WHEN contains(lower(coalesce(user_agent, '')), 'google-inspectiontool') THEN 'Google-InspectionTool' WHEN contains(lower(coalesce(user_agent, '')), 'googlebot') THEN 'Googlebot' WHEN contains(lower(coalesce(user_agent, '')), 'bingbot') THEN 'Bingbot' WHEN contains(lower(coalesce(user_agent, '')), 'perplexitybot') THEN 'PerplexityBot' WHEN contains(lower(coalesce(user_agent, '')), 'ccbot') THEN 'CCBot' WHEN contains(lower(coalesce(user_agent, '')), 'bytespider') THEN 'Bytespider' WHEN contains(lower(coalesce(user_agent, '')), 'youbot') THEN 'YouBot' WHEN contains(lower(coalesce(user_agent, '')), 'diffbot') THEN 'Diffbot' WHEN contains(lower(coalesce(user_agent, '')), 'cohere-ai') THEN 'cohere-ai' WHEN contains(lower(coalesce(user_agent, '')), 'meta-externalagent') THEN 'Meta-ExternalAgent' WHEN contains(lower(coalesce(user_agent, '')), 'applebot-extended') THEN 'Applebot-Extended' WHEN contains(lower(coalesce(user_agent, '')), 'amazonbot') THEN 'Amazonbot' END) IS NULL THEN 0 ELSE 1 END AS is_ai_bot, CASE WHEN contains(lower(coalesce(user_agent, '')), 'gptbot') THEN 'GPTBot' WHEN contains(lower(coalesce(user_agent, '')), 'oai-searchbot') THEN 'OAI-SearchBot' WHEN contains(lower(coalesce(user_agent, '')), 'chatgpt-user') THEN 'ChatGPT-User' WHEN contains(lower(coalesce(user_agent, '')), 'claudebot') THEN 'ClaudeBot' WHEN contains(lower(coalesce(user_agent, '')), 'claude-searchbot') THEN 'Claude-SearchBot' WHEN contains(lower(coalesce(user_agent, '')), 'claude-user') THEN 'Claude-User' WHEN contains(lower(coalesce(user_agent, '')), 'google-extended') THEN 'Google-Extended' WHEN contains(lower(coalesce(user_agent, '')), 'google-inspectiontool') THEN 'Google-InspectionTool' WHEN contains(lower(coalesce(user_agent, '')), 'googlebot') THEN 'Googlebot' WHEN contains(lower(coalesce(user_agent, '')), 'bingbot') THEN 'Bingbot' WHEN contains(lower(coalesce(user_agent, '')), 'perplexitybot') THEN 'PerplexityBot' WHEN contains(lower(coalesce(user_agent, '')), 'ccbot') THEN 'CCBot' WHEN contains(lower(coalesce(user_agent, '')), 'bytespider') THEN 'Bytespider' WHEN contains(lower(coalesce(user_agent, '')), 'youbot') THEN 'YouBot' WHEN contains(lower(coalesce(user_agent, '')), 'diffbot') THEN 'Diffbot' WHEN contains(lower(coalesce(user_agent, '')), 'cohere-ai') THEN 'cohere-ai' WHEN contains(lower(coalesce(user_agent, '')), 'meta-externalagent') THEN 'Meta-ExternalAgent' WHEN contains(lower(coalesce(user_agent, '')), 'applebot-extended') THEN 'Applebot-Extended' WHEN contains(lower(coalesce(user_agent, '')), 'amazonbot') THEN 'Amazonbot' END AS bot_name FROM (SELECT DISTINCT * FROM raw_requests)
